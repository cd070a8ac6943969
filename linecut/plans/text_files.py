"""Jobs that start from customer text files as they were delivered: a report, and a load that can be started again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecut.layout import Layout
from linecut.session import new_run_dir
from linecut.sinks.bulk import load_batches
from linecut.sources.fixed_width import parse_lines, read_text_lines, same_splits, text_lines

BATCH_SIZE = 20_000


def text_file_report(
    spark: SparkSession, paths: str | Sequence[str], layout: Layout, state: str = "NY", labels: Sequence[str] = ()
) -> DataFrame:
    """Per text file: ``path``, ``bytes``, ``records`` and ``ny_count``, the customers of ``state``.

    Every line counts as a record, blank and malformed ones included; only a line feed
    ends a line. ``labels`` names columns that Spark takes from folders like
    ``sender=a``; they are kept. A file without any line has no row.
    """
    lines = text_lines(spark, paths).select(
        *labels, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"), "value"
    )
    records = parse_lines(lines, layout, keep=(*labels, "path", "bytes"))
    return records.groupBy(*labels, "path").agg(
        F.max("bytes").alias("bytes"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("state") == F.lit(state)).alias("ny_count"),
    )


def load_text_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: Layout,
    loader,
    run: str = "text files",
    size: int = BATCH_SIZE,
    connections: int = 32,
) -> DataFrame:
    """Load every line of text files into the loader's table once, however often the load is stopped and started again.

    A batch is ``size`` consecutive lines of one file, parsed by ``layout`` without
    zero-fill, blank and malformed lines included. Its rows and the record that it is
    loaded are committed together. A load that is started again reads the files anew and
    skips the batches on record, so it also takes in files that have arrived since. A file is
    known by its path: to load it a second time, name another ``run``. If a loaded
    file has changed, the load fails and says in which batch.

    Lines are shuffled once, to bring each batch together. Returns a row for each batch
    of the files: ``file_name``, ``batch_id``, ``first_row`` and ``row_count``.
    """
    report = f"{new_run_dir(spark, 'text-load')}/report"
    with same_splits(spark):
        lines = read_text_lines(spark, paths, with_line_no=True)
        batched = lines.withColumn("batch_id", F.floor((F.col("line_no") - 1) / size).cast("bigint"))
        rows = parse_lines(batched, layout, fill=False, keep=("file_name", "batch_id"))
        batches = load_batches(rows, ["file_name", "batch_id"], layout.names, loader, report, run, connections)
    return batches.select("file_name", "batch_id", (F.col("batch_id") * size).alias("first_row"), "row_count")
