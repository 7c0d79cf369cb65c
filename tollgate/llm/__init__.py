"""Preparing text corpora for language models: extraction, filtering, dedup, mixing, tokens."""
