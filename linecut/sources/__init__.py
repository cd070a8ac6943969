"""Readers: Parquet tables, text files and fixed-width parsing, and record generators."""
