"""Many small delivered files kept as a compact archive, from which each comes back byte for byte."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecut.sources.fixed_width import file_sizes

#: Bytes of delivered files in one file of the archive, about; compressed it is much smaller.
FILE_BYTES = 512 << 20


def archive_files(spark: SparkSession, paths: str | Sequence[str], archive: str) -> int:
    """Add the files to the archive, a Parquet table under ``archive``, and return how many files it took for them.

    The table is sorted by path, in small row groups with their range of paths and a
    Bloom filter. So :func:`restore_files` reads little more than the files it is asked for.
    A file must be smaller than 2 GB. It is taken in whole, whatever its bytes; Spark
    passes over files without any, so these aren't archived.
    """
    files = spark.read.format("binaryFile").load([paths] if isinstance(paths, str) else list(paths))
    sizes = file_sizes(spark, files)
    size = sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    parts = 1 + size // FILE_BYTES
    rows = files.select("path", F.col("modificationTime").alias("modified"), F.col("length").alias("bytes"), F.crc32("content").alias("checksum"), "content")
    part = F.size(F.filter(F.lit(range_starts(sizes, parts)).cast("array<string>"), lambda start: start <= F.col("path")))
    writer = rows.repartitionById(parts, part).sortWithinPartitions("path").write.mode("append").option("compression", "zstd")
    writer = writer.option("parquet.block.size", str(8 << 20)).option("parquet.bloom.filter.enabled#path", "true")
    writer.parquet(archive)
    return parts


def range_starts(sizes: DataFrame, parts: int) -> list[str]:
    """The first paths of all ranges but the lowest, when files are split by path into ``parts`` ranges of about as many files.

    They come from the listing. If the rows with the contents were split by range, Spark would read all files once more for it.
    """
    if parts == 1:
        return []
    ranges = sizes.select("file_name").repartitionByRange(parts, "file_name")
    firsts = ranges.groupBy(F.spark_partition_id()).agg(F.min("file_name").alias("first")).collect()
    return sorted(r["first"] for r in firsts)[1:]


def restore_files(spark: SparkSession, archive: str, paths: Sequence[str] | None = None) -> DataFrame:
    """``path`` and ``content`` of all archived files, or of those named, as they were delivered.

    A file whose content doesn't have its checksum any more fails the job.
    """
    files = spark.read.parquet(archive)
    if paths is not None:
        files = files.where(F.col("path").isin(list(paths)))
    damaged = F.raise_error(F.concat(F.lit("damaged in the archive: "), "path")).cast("binary")
    return files.select("path", F.when(F.crc32("content") == F.col("checksum"), F.col("content")).otherwise(damaged).alias("content"))


def archive_report(restored: DataFrame) -> DataFrame:
    """``path``, ``bytes``, ``lines`` (line feeds) and ``checksum`` (CRC-32) of restored files."""
    # As a string the content has the same bytes, whether or not they are UTF-8.
    other = F.octet_length(F.replace(F.col("content").cast("string"), F.lit("\n"), F.lit("")))
    lines = F.octet_length("content") - other
    return restored.select("path", F.octet_length("content").cast("bigint").alias("bytes"), lines.cast("bigint").alias("lines"), F.crc32("content").alias("checksum"))
