"""Streaming jobs over landing customer files: ingest, running counts and upserts."""
