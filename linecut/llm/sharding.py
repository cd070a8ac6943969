"""Put keyed rows into shards by jump consistent hashing.

A key jumps from shard to shard: standing at shard b it draws a number u from
(0, 1] and jumps to floor((b + 1) / u). The last place below the shard count is
its shard. The jumps depend on the key alone, so with one more shard a row either
stays or moves into the new one. No table of ring positions is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecut.llm.components import saved

#: Jumps that are worked out; the chance that a key needs more is below 1e-20 for a million shards.
JUMPS = 64
_POSITION_BITS = 33


def shard_of(key: str | Column, shards: int) -> Column:
    """Shard of the key, from 0 to ``shards`` - 1. Keys are compared as text; null is a key of its own."""
    steps = F.sequence(F.lit(1), F.lit(min(shards, JUMPS)))
    text = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit("\x00null"))

    def jump(state: Column, step: Column) -> Column:
        # The upper 31 bits of a hash, plus 1, over 2**31: evenly spread over (0, 1].
        draw = (F.shiftrightunsigned(F.xxhash64(text, step), 33) + 1) / F.lit(float(1 << 31))
        to = F.least(F.floor((state["next"] + 1) / draw), F.lit(1 << 40)).cast("bigint")
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("shard"), to.alias("next"))
        ).otherwise(state)

    zero = F.lit(0).cast("bigint")
    return F.aggregate(steps, F.struct(zero.alias("shard"), zero.alias("next")), jump, lambda s: s["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id") -> DataFrame:
    """``docs`` with a column ``shard``; it replaces one of that name. Nothing is shuffled."""
    return docs.withColumn("shard", shard_of(key, shards))


def shard_manifest(docs: DataFrame, shards: int = 8, key: str = "doc_id") -> DataFrame:
    """Per row: the key, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the UTF-8 length of the text plus 1 and ``text_crc32`` its unsigned
    CRC-32; a null text counts as empty. ``law`` says that the key decides.
    ``slot`` numbers the rows of a shard from 0 without gaps, and ``grown_shard``
    is the shard with one more shard. Each task numbers its own rows, and a small
    table of counts says where it starts, so no shard is gathered in one place.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        key,
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"),
    )
    rows = saved(rows.sortWithinPartitions("shard", key)).withColumn("place", F.monotonically_increasing_id())
    rows = rows.withColumn("task", F.shiftright("place", _POSITION_BITS))
    counts = rows.groupBy("task", "shard").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("task", "shard", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("begin"))
    return rows.join(begins, ["task", "shard"]).select(
        key, "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("place") + F.col("begin")).alias("slot"), "grown_shard"
    )
