"""Readers and writers: fixed-schema table scans, CSV, the request log and the star store."""
