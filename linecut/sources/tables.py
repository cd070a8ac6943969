"""Access to the Parquet tables a job reads, by folder and table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecut.layout import Layout, layout_from_table


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table stored as ``<base_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_layout(spark: SparkSession, base_dir: str, name: str = "standard") -> Layout:
    """The named layout from the ``layout_fields`` table in ``base_dir``."""
    return layout_from_table(read_table(spark, base_dir, "layout_fields"), name)
