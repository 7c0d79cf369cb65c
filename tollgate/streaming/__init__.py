"""Structured Streaming jobs: the screen, daily usage and offender alerts as data arrives."""
