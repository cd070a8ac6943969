"""Operators Spark lacks as one call: gap-free ordinals, latest-per-key and profiles."""
