"""Counting, per character position, the lines that hold a space there.

Each line is encoded once as UTF-32, where every code point takes exactly four
bytes, and cut into pieces of ``chunk`` characters. The pieces are grouped by their
number, with one plain counter for each position in a piece. So the input is read
once however wide its lines are, and the aggregate is small enough for whole-stage
code generation (Spark turns it off for plans with more than 100 fields).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# U+0020 in UTF-32 (big-endian, as Java's "UTF-32" encoder writes it, without a byte-order mark).
SPACE_UTF32 = b"\x00\x00\x00\x20"


def code_points(line: Column) -> Column:
    """The line as UTF-32 bytes: four bytes per code point."""
    return F.encode(line, "UTF-32")


def space_counts(
    lines: DataFrame, line_col: str, width: int | None = None, keys: Sequence[str] = (), chunk: int = 60
) -> DataFrame:
    """Per ``keys`` group and position: how many lines hold U+0020 there.

    Columns: keys..., ``position``, ``spaces`` and ``lines``, the lines looked at. With
    ``width``, positions 0 to ``width`` - 1 of every line; a line too short has no space
    there. Without it, each line counts as far as it goes.
    """
    keys = list(keys)
    length = F.char_length(line_col) if width is None else F.lit(width)
    last = F.floor((F.greatest(length, F.lit(1)) - 1) / F.lit(chunk)).cast("int")
    coded = lines.select(*keys, code_points(F.col(line_col)).alias("_cp"), F.explode(F.sequence(F.lit(0), last)).alias("_part"))
    pieces = coded.select(*keys, "_part", F.substring(F.col("_cp"), F.col("_part") * F.lit(4 * chunk) + 1, F.lit(4 * chunk)).alias("_cp"))
    counters = [F.count_if(F.substring("_cp", 4 * p + 1, 4) == F.lit(SPACE_UTF32)).alias(f"_p{p}") for p in range(chunk)]
    grouped = pieces.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("lines"), *counters)
    cells = [F.struct((F.col("_part") * chunk + p).alias("position"), F.col(f"_p{p}").alias("spaces")) for p in range(chunk)]
    found = grouped.select(*keys, "lines", F.inline(F.array(*cells))).select(*keys, "position", "spaces", "lines")
    return found if width is None else found.where(F.col("position") < width)
