"""Operators for preparing text corpora: cleaning, deduplication, scoring, mixing and sharding."""
