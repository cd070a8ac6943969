"""Drop lines that many documents share, such as menus, footers and notices.

Lines are compared by a key that ignores case and outer spaces. Every document gives
the hashes of its distinct keys, which are counted with map-side aggregation, so a
line in a third of all documents is as cheap as any other. The hashes of lines over
the threshold then find the places to drop, and what is left of each document is
put together again by position.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecut.llm.components import saved

#: Keys with at least this share of all repeated lines are looked up in every task, so there are at most so many; others are joined.
FREQUENT = 1 << 14
SPACES = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without outer ``[\\x20\\x09-\\x0D]`` and with A-Z, but no other letter, in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    plain = F.octet_length(bare) == F.length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _hashes(key: Column) -> list[Column]:
    """128 bits that stand for a key."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def common_lines(docs: DataFrame, least_chars: int, least_docs: int) -> DataFrame:
    """``h1``, ``h2``, ``n`` (documents) and ``last`` (the greatest id) of the keys that so many documents hold."""
    keys = F.array_distinct(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), line_key))
    held = docs.select("doc_id", F.explode(keys).alias("key")).where(F.length("key") >= least_chars)
    return held.groupBy(*_hashes(F.col("key"))).agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= least_docs)


def drop_common_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``clean_text``, the text without lines that many documents share.

    A key of at least ``least_chars`` code points that ``least_docs`` documents hold
    loses all its lines, but for those in the document with the greatest ``doc_id``
    among them. Only ``\\n`` ends a line, and the other lines stay as they are.

    Every row gives one row and counts as one document; rows that repeat an id and
    hold a line together keep or lose it together. A row without an id comes before
    all others, and lines that only such rows hold stay. A null or empty text is one
    empty line. Columns of ``docs`` named like a result are replaced.
    """
    results = {"n_lines", "n_dropped", "clean_text"}
    others = [c for c in docs.columns if c.lower() not in results | {"text"}]
    text = F.coalesce("text", F.lit(""))
    common = saved(common_lines(docs, least_chars, least_docs))
    total = common.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = F.col("n") * FREQUENT >= total

    # The id and a hash of its text name a document, also where ids repeat.
    places = docs.select(F.col("doc_id").alias("id"), F.xxhash64(text).alias("own"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    places = places.select("id", "own", "pos", line_key(F.col("line")).alias("key")).where(F.length("key") >= least_chars)
    places = places.select("id", "own", "pos", *_hashes(F.col("key")))
    frequent = common.where(often).select(F.col("h1").alias("f1"), F.col("h2").alias("f2"), F.col("last").alias("frequent_last"))
    places = places.join(F.broadcast(frequent), (F.col("h1") == F.col("f1")) & (F.col("h2") == F.col("f2")), "left")
    # Lines that are already found go to any partition of the second join, so no key fills one.
    found = F.col("f1").isNotNull()
    places = places.select("id", "own", "pos", "frequent_last", found.alias("found"), F.when(found, F.xxhash64("id", "pos")).otherwise(F.col("h1")).alias("h1"), "h2")
    rare = common.where(~often).select(F.col("h1").alias("r1"), F.col("h2").alias("r2"), F.col("last").alias("rare_last"))
    places = places.join(rare, (F.col("h1") == F.col("r1")) & (F.col("h2") == F.col("r2")) & ~F.col("found"), "left")
    last = F.coalesce("frequent_last", "rare_last")
    dropped = places.where(last.isNotNull() & (F.isnull("id") | (F.col("id") < last))).groupBy("id", "own").agg(F.collect_list("pos").alias("gone"))

    rows = docs.select(F.struct(*others).alias("row"), F.xxhash64(text).alias("row_own"), F.split(text, "\n").alias("lines"))
    rows = rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("row_own") == F.col("own")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.when(F.isnull("gone"), F.col("lines")).otherwise(F.transform(left, lambda i: F.get("lines", i)))
    return rows.select(
        "row.*",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(kept)).cast("bigint").alias("n_dropped"),
        F.array_join(kept, "\n").alias("clean_text"),
    )
