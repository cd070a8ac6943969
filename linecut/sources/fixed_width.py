"""Fixed-width parsing as one projection of built-in column expressions.

A field is the code points ``[start, start + read_width)`` of the cleaned line
('' past its end), stripped of Unicode whitespace, and zero-filled where the
layout asks for it. No line is rejected: blank, short and shifted lines are cut
where the layout says, exactly as the per-line parser they replace did. Because
the projection is a plain ``select``, Catalyst prunes the fields a query does
not use and pushes filters on them next to the scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecut.functions.text import clean_line, slice_chars, strip_ws, zero_fill
from linecut.layout import Layout
from linecut.operators.small_join import join_counted


def field_columns(line: Column, layout: Layout, fill: bool = True) -> list[Column]:
    """One column per layout field, named after it, from a cleaned line."""
    out = []
    for f in layout.fields:
        value = strip_ws(slice_chars(line, f.start, f.read_end))
        if fill and f.fill_to:
            value = zero_fill(value, f.fill_to)
        out.append(value.alias(f.name))
    return out


def parse_lines(
    df: DataFrame,
    layout: Layout,
    value_col: str = "value",
    fill: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse a column of raw lines into the layout's fields.

    One trailing CR and one leading byte-order mark are dropped first. ``keep``
    names input columns to carry in front of the fields (file name, line
    number, arrival time). ``fill=False`` leaves zero-fill fields as found,
    as the bulk-load path does.
    """
    # The cleaned line is projected once and referenced by every field; passing
    # the cleaning expression into each field would repeat it per field.
    cleaned = df.select(*[F.col(k) for k in keep], clean_line(F.col(value_col)).alias("_line"))
    return cleaned.select(*[F.col(k) for k in keep], *field_columns(F.col("_line"), layout, fill))


@contextmanager
def same_splits(spark: SparkSession) -> Iterator[None]:
    """Files are split alike by all jobs inside, even if executors come or go in between."""
    key = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(key, None)
    if before is None:
        spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)


def text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of text files in the column ``value``. Only a line feed ends a line."""
    lines = spark.read.option("lineSep", "\n").text([paths] if isinstance(paths, str) else list(paths))
    return lines.withColumn("value", F.make_valid_utf8("value"))


def read_text_lines(spark: SparkSession, paths: str | Sequence[str], with_line_no: bool = False) -> DataFrame:
    """Lines of text files with the file each came from.

    Blank lines are kept, and bytes that aren't UTF-8 become one U+FFFD each, so that
    later fields keep their places. Only a line feed ends a line; a carriage return
    before it stays in ``value`` and is dropped by :func:`parse_lines`. Columns:
    ``file_name`` (full path), ``value`` and, with ``with_line_no``, the 1-based
    ``line_no`` of the line in its file.

    Line numbers follow the scan: every row gets a scan-order id, and a table
    with one row per file split (its line count and first id) gives each split's
    offset in its file. No line is sorted or shuffled. The files are read once for that
    table here and again by whoever uses the result; run both inside :func:`same_splits`
    where executors may come or go. A file that was split otherwise the second time fails the job.
    """
    raw = text_lines(spark, paths)
    if not with_line_no:
        return raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    split = ["file_name", "_block", "_length", "_part"]
    scanned = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_block_length").alias("_length"),
        F.spark_partition_id().alias("_part"),
        F.col("value"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = scanned.groupBy(*split).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(*split, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = join_counted(scanned, offsets, split, "left")
    line_no = F.coalesce(F.col("_offset") + F.col("_id") - F.col("_first") + 1, F.raise_error(F.lit("the files were split in another way")).cast("bigint"))
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "value")


def file_sizes(spark: SparkSession, paths: str | Sequence[str] | DataFrame) -> DataFrame:
    """Size of every input file in bytes and MiB, from the file listing only
    (contents are not read). Files that were listed before, as Spark's
    ``binaryFile`` table, are not listed again."""
    if isinstance(paths, str):
        paths = [paths]
    listing = paths if isinstance(paths, DataFrame) else spark.read.format("binaryFile").load(list(paths))
    return listing.select(
        F.col("path").alias("file_name"),
        F.col("length").alias("bytes"),
        (F.col("length") / F.lit(1048576.0)).alias("mib"),
    )


def read_fixed_width(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: Layout,
    fill: bool = True,
    with_file: bool = False,
) -> DataFrame:
    """Read fixed-width text files straight into the layout's declared schema."""
    lines = read_text_lines(spark, paths)
    return parse_lines(lines, layout, fill=fill, keep=("file_name",) if with_file else ())
