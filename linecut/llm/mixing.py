"""Mix sources to target weights with hash thresholds.

A source gives every document so many whole times, and once more those whose hash
lies below a threshold. The threshold comes from histograms: sizes are summed by
source and hash bucket, the running sum shows in which bucket the budget ends,
and only that bucket is split into finer ones, until it holds a single hash.
Nothing is sorted, and a larger budget always keeps what a smaller one had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecut.llm.components import saved

#: A table with a row for each source is sent to all tasks if it has at most so many rows.
MOST_SOURCES = 300_000
#: Bits of the hash that one histogram tells apart, and all that count.
STEP, BITS = 12, 60
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words (runs of other characters than ``[\\x20\\x09-\\x0D]``); 0 for null."""
    plain = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.coalesce(F.size(F.array_remove(F.split(plain, " "), "")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, most: int = 3, weights: int = 3) -> DataFrame:
    """``target`` per source: shares of the total by weight, none above ``most`` times its ``source_size``.

    Sources in code-point order, null last, weigh 1, 2, ... ``weights``, repeating.
    What a limit cuts off is shared among the others by weight, again and again;
    that ends where every open source gets the same amount per unit of weight. So
    one pass in the order of size per weight finds who meets the limit. The table
    has one row for each source.
    """
    ranked = sizes.withColumn(
        "weight", F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(weights)) + 1
    )
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    levels = ranked.withColumn("level", level).withColumn("open", level * F.col("weight") < limit)
    shared = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(everything)
    return levels.withColumn("target", F.least(limit.cast("double"), F.coalesce(shared * F.col("weight"), limit.cast("double")))).select(
        "source", "source_size", "target"
    )


def _everywhere(sources: DataFrame) -> DataFrame:
    """A table with one row for each source, to be joined without moving the rows it is joined with, so that no source fills a task."""
    sources = saved(sources)
    return F.broadcast(sources) if sources.count() <= MOST_SOURCES else sources


def _key(doc_id: str | Column) -> Column:
    """A hash of ``BITS`` bits that depends on the id alone."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.shiftrightunsigned(F.xxhash64(doc_id.cast("string"), F.lit("mix")), 64 - BITS)


def mix_plan(rows: DataFrame, most: int = 3) -> DataFrame:
    """What the mix takes from each source, from rows with ``source``, ``size`` and ``key``.

    Columns: ``plan_source``, ``source_size``, ``target``, ``whole`` (times that every
    document is taken) and ``threshold`` (documents with a lower key are taken once more).
    """
    targets = saved(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), most))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("bigint")
    # "prefix" names the bucket in which the budget ends, "need" is what is still to be taken from it.
    need = F.col("target") - whole * F.col("source_size")
    edge = targets.select(F.col("source").alias("s"), F.lit(0).cast("bigint").alias("prefix"), need.alias("need"))
    for shift in range(BITS - STEP, -1, -STEP):
        inside = rows.join(_everywhere(edge), F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("key", shift + STEP) == F.col("prefix")))
        buckets = inside.groupBy("s", F.shiftright("key", shift).alias("bucket")).agg(F.sum("size").alias("n"), F.first("need").alias("need"))
        so_far = F.sum("n").over(Window.partitionBy("s").orderBy("bucket"))
        left = (F.col("need") - F.col("upto") + F.col("n")).alias("need")
        reached = buckets.withColumn("upto", so_far).where("upto > need").groupBy("s").agg(F.min(F.struct("bucket", left, "n")).alias("b"))
        edge = reached.select("s", F.col("b.bucket").alias("prefix"), F.col("b.need").alias("need"), F.col("b.n").alias("n"))
    # The last bucket is one hash: taken too if that comes nearer to the target.
    bound = edge.select("s", (F.col("prefix") + F.when(2 * F.col("need") > F.col("n"), 1).otherwise(0)).alias("threshold"))
    return targets.join(bound, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", whole.alias("whole"), F.coalesce("threshold", F.lit(0)).alias("threshold")
    )


def mix_sources(docs: DataFrame, most: int = 3) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``times`` and ``taken``.

    ``size`` counts words, ``times`` says how often the mix holds the document and
    ``taken`` is their product. The words taken from a source differ from its
    target by at most half of one document. Every row gives one row; rows that
    repeat ``doc_id`` share their hash and so their fate. A null source is a
    source of its own, and a null or empty text has size 0.
    """
    rows = saved(docs.select("doc_id", "source", word_count("text").alias("size"), _key("doc_id").alias("key")))
    times = (F.col("whole") + (F.col("key") < F.col("threshold")).cast("int")).cast("bigint")
    return rows.join(_everywhere(mix_plan(rows, most)), F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id", "source", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken")
    )


def mixed(docs: DataFrame, most: int = 3) -> DataFrame:
    """The mix itself: every document as often as it is taken, all columns unchanged. Texts aren't shuffled."""
    rows = saved(docs.select("source", word_count("text").alias("size"), _key("doc_id").alias("key")))
    plan = mix_plan(rows, most).select(*(F.col(c).alias(f"_mix_{c}") for c in ("plan_source", "whole", "threshold")))
    times = (F.col("_mix_whole") + (_key(docs["doc_id"]) < F.col("_mix_threshold")).cast("int")).cast("int")
    joined = docs.join(_everywhere(plan), docs["source"].eqNullSafe(F.col("_mix_plan_source"))).withColumn("_mix_times", times).where("_mix_times > 0")
    return joined.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), "_mix_times"))).select(docs.columns)
