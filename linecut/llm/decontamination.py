"""Find benchmark passages in documents with spaced seeds.

A spaced seed is a fixed mask over consecutive words: positions marked 1 are
hashed, those marked 0 are ignored, so a replaced word under a 0 doesn't matter.
Equal seed hashes of a document and a benchmark item say where the two may lie on
top of each other; the words around are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecut.llm.components import saved

#: Of 12 or more words, a fifth of which may be replaced in each run, some stretch always fits one of these masks.
MASKS = ("11111", "1101011", "11001011")
#: The same for items of 3 to 12 words, of which at most a fifth may be replaced.
SHORT, SHORT_MASKS = 12, ("111", "1101")
#: Documents with hits are looked up in all tasks if there are at most so many; else all texts are shuffled.
MOST_HITS = 300_000
#: An overlap counts if in some run of so many words (or the whole item, if shorter) this percentage is equal.
RUN, PERCENT = 13, 80


def words_of(text: str) -> Column:
    """The words (runs of other characters than ``[\\x20\\x09-\\x0D]``), A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate(text, upper + "\t\n\x0b\x0c\r", upper.lower() + "     ")
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def seeds(texts: DataFrame, key: str, masks: Sequence[str], first: int = 0) -> DataFrame:
    """``key``, ``seed`` and ``at`` (its first word) for every seed of ``texts``, which has the array ``words``.

    The array is laid beside itself, each copy one word further, so that a row
    has all words that a mask can see. Masks are told apart by their numbers, from ``first`` on.
    """
    width = max(map(len, masks))
    copies = [F.slice("words", k + 1, F.size("words")).alias(f"w{k}") for k in range(width)]
    rows = texts.select(key, F.posexplode(F.arrays_zip(*copies)).alias("at", "w"))
    hashed = []
    for number, mask in enumerate(masks, first):
        seen = [F.col(f"w.w{k}") for k, sign in enumerate(mask) if sign == "1"]
        hashed.append(F.when(seen[-1].isNotNull(), F.xxhash64(F.lit(number), *seen)))
    return rows.select(key, "at", F.explode(F.array(*hashed)).alias("seed"))


def find_leaks(docs: DataFrame, items: DataFrame, masks: Sequence[str] = MASKS, run: int = RUN, percent: int = PERCENT) -> DataFrame:
    """Overlaps of documents with benchmark items: ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``n_equal``.

    One row for each document and item that overlap, at the best place: from word
    ``first_word`` (0-based) the item covers ``n_words`` words of the document, of
    which ``n_equal`` are the same. A place counts if ``percent`` of some ``run``
    consecutive words agree, or of the whole item if it is shorter. Items of one or two
    words occur anywhere and aren't looked for. ``docs`` needs ``doc_id``
    and ``text``, ``items`` needs ``item_id`` and ``text``; null texts have no
    words, rows with a null id are left out, and repeated rows change nothing.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    tests = items.where("item_id IS NOT NULL").select("item_id", words_of("text").alias("words")).distinct()
    wanted = seeds(tests, "item_id", masks)
    short = tests.where(F.size("words") <= SHORT)
    all_masks = masks
    if not short.isEmpty():  # short masks meet many more places, so they are only used where needed
        wanted = wanted.union(seeds(short, "item_id", SHORT_MASKS, len(masks)))
        all_masks = (*masks, *SHORT_MASKS)
    given = seeds(texts.select("doc_id", words_of("text").alias("words")), "doc_id", all_masks)
    hits = given.join(wanted.withColumnRenamed("at", "item_at"), "seed")
    hits = saved(hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    if hits.count() <= MOST_HITS:
        hits = F.broadcast(hits)

    # Around each hit: lay the item over the document and mark equal words.
    laid = (
        texts.join(hits, "doc_id")
        .withColumn("words", words_of("text"))
        .join(tests.withColumnRenamed("words", "item"), "item_id")
        .withColumn("low", F.greatest(F.col("shift"), F.lit(0)))
        .withColumn("high", F.least(F.col("shift") + F.size("item"), F.size("words")))
        .withColumn("equal", F.expr("transform(sequence(low, high - 1), i -> IF(words[i] = item[i - shift], 1, 0))"))
        .withColumn("run", F.least(F.lit(run), F.size("item")))
        .select("doc_id", "item_id", "low", "equal", "run")
    )
    agree = F.expr(
        f"size(equal) >= run AND exists(sequence(0, greatest(size(equal) - run, 0)),"
        f" i -> 100 * aggregate(slice(equal, i + 1, run), 0, (n, x) -> n + x) >= {percent} * run)"
    )
    best = F.max(F.struct(F.aggregate("equal", F.lit(0), lambda n, x: n + x).alias("n_equal"), (-F.col("low")).alias("back"), F.size("equal").alias("n_words")))
    return laid.where(agree).groupBy("doc_id", "item_id").agg(best.alias("b")).select(
        "doc_id",
        "item_id",
        (-F.col("b.back")).cast("bigint").alias("first_word"),
        F.col("b.n_words").cast("bigint").alias("n_words"),
        F.col("b.n_equal").cast("bigint").alias("n_equal"),
    )


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that overlap with no benchmark item, all columns unchanged."""
    leaks = saved(find_leaks(docs, items).select("doc_id").distinct())
    if leaks.count() <= MOST_HITS:
        leaks = F.broadcast(leaks)
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
