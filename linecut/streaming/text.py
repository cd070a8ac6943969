"""Customer text files taken in as they land: fitting lines to a table, the others to a quarantine.

Both outputs are parts of one Parquet table, written by one sink. Its commit log names
the files of a micro-batch all at once, so a line is in exactly one of the outputs, or,
after a stop, in neither until its micro-batch is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecut.functions.checks import misfit_reason
from linecut.functions.text import clean_line
from linecut.layout import Layout
from linecut.sources.fixed_width import field_columns

OUTCOMES = ("fits", "quarantine")


def judged_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """``file_name``, the fields of lines that fit the layout, ``value`` and ``reason`` of the others, and ``outcome``."""
    cleaned = lines.select("file_name", "value", clean_line("value").alias("_line"))
    judged = cleaned.withColumn("reason", misfit_reason(F.col("_line"), layout))
    fits = F.isnull("reason")
    return judged.select(
        "file_name",
        *(F.when(fits, c).alias(name) for c, name in zip(field_columns(F.col("_line"), layout), layout.names, strict=True)),
        F.when(~fits, F.col("value")).alias("value"),
        "reason",
        F.when(fits, OUTCOMES[0]).otherwise(OUTCOMES[1]).alias("outcome"),
    )


def stream_text_files(
    spark: SparkSession,
    landing: str,
    layout: Layout,
    out_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in the text files that land in a folder, each line exactly once, and return the lines that fit so far.

    Only a line feed ends a line. Lines that fit ``layout`` are parsed into the table
    under ``out_dir``; the others go there unchanged as its quarantine
    (:func:`quarantined_lines`), with the first reason that applies. With the same
    ``checkpoint_dir`` a later call goes on where the last one stopped. By default it
    takes in what has landed and ends; with ``processing_time`` it keeps running.
    Files must land whole, for instance by a rename, and aren't read again if they change.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(landing).select(F.col("_metadata.file_name").alias("file_name"), F.make_valid_utf8("value").alias("value"))
    writer = judged_lines(lines, layout).writeStream.format("parquet").partitionBy("outcome").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start(out_dir)
    if processing_time is None:
        query.awaitTermination()
    return fitting_lines(spark, out_dir, layout)


def _outcome(spark: SparkSession, out_dir: str, layout: Layout, outcome: str) -> DataFrame:
    columns = ", ".join(f"`{c}` string" for c in ("file_name", *layout.names, "value", "reason", "outcome"))
    return spark.read.schema(columns).parquet(out_dir).where(F.col("outcome") == outcome)


def fitting_lines(spark: SparkSession, out_dir: str, layout: Layout) -> DataFrame:
    """The parsed lines that a stream has written so far, with ``file_name``."""
    return _outcome(spark, out_dir, layout, OUTCOMES[0]).select("file_name", *layout.names)


def quarantined_lines(spark: SparkSession, out_dir: str, layout: Layout) -> DataFrame:
    """The lines that a stream has set aside so far: ``file_name``, ``value`` as delivered, and ``reason``."""
    return _outcome(spark, out_dir, layout, OUTCOMES[1]).select("file_name", "value", "reason")
