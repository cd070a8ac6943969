"""Headerless CSV that reads back to exactly the values written.

Spark's CSV defaults lose information: the writer trims outer spaces and the
reader turns ``""`` into NULL. These options keep outer spaces, write '' as
``""`` and NULL as an unquoted marker (``\\N``, which PostgreSQL's
``COPY ... (FORMAT csv, NULL '\\N')`` also understands), double embedded quotes
and quote values with commas or line breaks. A value equal to the marker could
not be told apart from NULL, so writing one fails the job.
"""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from linecut.session import mounted_path, ship_code

NULL_MARKER = "\\N"
#: Most rows that one task writes or copies at a time for a single file.
PART_ROWS = 1_000_000


def csv_options(null_marker: str = NULL_MARKER) -> dict[str, str]:
    """Options shared by the writer and the reader."""
    return {
        "header": "false",
        "quote": '"',
        "escape": '"',
        "nullValue": null_marker,
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
    }


def refuse_null_marker(df: DataFrame, null_marker: str = NULL_MARKER) -> DataFrame:
    """Fail the job on any string value equal to the null marker, checked as rows stream by."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(
                c == F.lit(null_marker),
                F.raise_error(F.lit(f"value of {field.name} equals the CSV null marker {null_marker}")),
            ).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    null_marker: str = NULL_MARKER,
    partition_by: tuple[str, ...] = (),
    rows_per_file: int | None = None,
) -> None:
    """Write headerless CSV that :func:`read_csv` reads back unchanged.

    An existing folder is refused unless ``mode="overwrite"`` is asked for.
    """
    writer = refuse_null_marker(df, null_marker).write.mode(mode).options(**csv_options(null_marker))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if rows_per_file is not None:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.csv(path)


def write_one_csv(df: DataFrame, path: str, mode: str = "errorifexists", null_marker: str = NULL_MARKER) -> None:
    """Like :func:`write_csv`, but all rows go into one file of the folder.

    Tasks write parts of at most ``PART_ROWS`` rows and then copy each part to its
    place in the file, so that no task handles all rows. This needs a folder that all
    machines mount. On other stores, where a file can only be written from
    start to end, one task writes it.
    """
    spark = df.sparkSession
    folder = mounted_path(spark, path)
    if folder is None:
        write_csv(df.repartition(1), path, mode, null_marker)
        return
    before = set(Path(folder).glob("part-*"))
    write_csv(df, path, mode, null_marker, rows_per_file=PART_ROWS)
    parts = sorted(set(Path(folder).glob("part-*")) - before)
    if len(parts) < 2:
        return
    ends = list(accumulate(part.stat().st_size for part in parts))
    whole = parts[0].with_name(f"_{parts[0].name}")  # readers skip this name
    whole.touch()

    def copy(part: tuple[Path, int]) -> None:
        with part[0].open("rb") as source, whole.open("r+b") as target:
            target.seek(part[1])
            shutil.copyfileobj(source, target, 1 << 20)

    ship_code()
    spark.sparkContext.parallelize(list(zip(parts, [0, *ends])), len(parts)).foreach(copy)
    if whole.stat().st_size != ends[-1]:
        raise RuntimeError(f"{whole} doesn't have the size of its parts, which are left in place")
    for part in parts:
        part.unlink()
        part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    whole.rename(parts[0])


def count_csv_rows(spark: SparkSession, file: str) -> int:
    """The rows of one file written by :func:`write_csv`, counted by many tasks if it is large.

    A line break ends a row if an even number of quotes comes before it. A task
    can't know whether its block of the file begins inside a quoted value, so it counts for both cases.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(file, lineSep="\n").select(F.col("_metadata.file_block_start").alias("block"), (quotes % 2).alias("odd"))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, int, int]] = {}
        for batch in batches:
            blocks, odd = (column.to_numpy() for column in batch.columns)
            for block in np.unique(blocks).tolist():
                quoted, even_ends, odd_ends = found.get(block, (0, 0, 0))
                inside = (quoted + np.cumsum(odd[blocks == block])) % 2
                n = int(inside.sum())
                found[block] = (int(inside[-1]), even_ends + len(inside) - n, odd_ends + n)
        yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*((b, *f) for b, f in found.items()))] or [pa.array([], pa.int64())] * 4, names)

    names = ["block", "quoted", "even_ends", "odd_ends"]
    ship_code()
    rows = quoted = 0
    for part in sorted(lines.mapInArrow(tally, ", ".join(f"{n} bigint" for n in names)).collect()):
        rows += part.odd_ends if quoted else part.even_ends
        quoted ^= part.quoted
    return rows


def read_csv(spark: SparkSession, path: str, schema: StructType, null_marker: str = NULL_MARKER) -> DataFrame:
    """Read CSV written by :func:`write_csv` with its declared schema; quoted
    values may span lines."""
    opts = csv_options(null_marker)
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
