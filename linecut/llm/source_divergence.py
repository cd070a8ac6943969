"""How far the sources of a language differ in their words, and in which ones.

Each source of a language is a segment tree over the language's terms whose leaves
are the term's counts. Trees are hash-consed: subtrees with the same counts, in one
source or in several, are one node. Two sources are compared by walking both trees
at once, and a pair of nodes that comes up again is priced once. Spark deals the
terms out in blocks, so a tree stays small and all blocks are compared in parallel.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecut.llm.components import saved
from linecut.operators.ordinal import with_row_index
from linecut.session import ship_code

SCALE = 1_000_000_000
SMOOTHING = 5
#: Leaves of all trees of a block together, at most.
BLOCK_LEAVES = 1 << 17
#: Distinct terms that a task gathers before it hands them on.
GATHERED = 1_000_000
#: Bytes of terms: ASCII letters, in lower case, and all of other characters. Any other byte parts them.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: ``n`` occurrences and ``docs`` documents. A term may come more than once."""
    seen: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def gathered() -> Iterator[pa.RecordBatch]:
        for group, terms in seen.items():
            columns = [pa.array([name] * len(terms), pa.string()) for name in group]
            counts = [pa.array(terms.values(), pa.int64()), pa.array([docs[group][t] for t in terms], pa.int64())]
            yield pa.record_batch([*columns, pa.array(terms, pa.binary()).cast(pa.string()), *counts], ["lang", "source", "term", "n", "docs"])
        seen.clear()
        docs.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            found = Counter(text.as_py().translate(_TERM_BYTES).split())
            seen[lang, source].update(found)
            docs[lang, source].update(found.keys())
        if sum(map(len, seen.values())) > GATHERED:
            yield from gathered()
    yield from gathered()


def scaled_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / total), exact for a total below 9e15."""
    whole, rest = np.divmod(count, total)
    share = whole
    for _ in range(3):  # a thousandfold at a time stays within 64 bits
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return 1 + share


class Forest:
    """Hash-consed segment trees of one block: one tree for each row of a table of counts."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        leaves = np.full((len(counts), width), -1, np.int64)  # -1: no term
        leaves[:, : counts.shape[1]] = counts
        self.counts, nodes = np.unique(leaves, return_inverse=True)
        nodes = nodes.reshape(leaves.shape)
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        size = len(self.counts)
        while nodes.shape[1] > 1:
            pairs, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.children.append((pairs // size, pairs % size))
            nodes, size = above.reshape(len(counts), -1), len(pairs)
        self.roots = nodes[:, 0]

    def distances(self, one: int, others: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Sum over all terms of the difference in scaled share between tree ``one`` and each of ``others``."""
        tree, a, b = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), np.int64)
        for left, right in reversed(self.children):
            tree, times = np.tile(tree, 2), np.tile(times, 2)
            a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
            size = int(max(a.max(), b.max())) + 1
            pairs, at = np.unique((tree * size + a) * size + b, return_inverse=True)
            times = np.bincount(at, times, len(pairs)).astype(np.int64)
            tree, a, b = pairs // size // size, pairs // size % size, pairs % size
        is_term = self.counts[a] >= 0
        tree, a, b, times = tree[is_term], a[is_term], b[is_term], times[is_term]
        apart = np.abs(
            scaled_share(self.counts[a] + SMOOTHING, totals[one]) - scaled_share(self.counts[b] + SMOOTHING, totals[others[tree]])
        )
        out = np.zeros(len(others), np.int64)
        np.add.at(out, tree, apart * times)
        return out


def _share(n: str, total: str) -> Column:
    return F.expr(f"1 + (CAST({SCALE} AS DECIMAL(10, 0)) * CAST({n} + {SMOOTHING} AS DECIMAL(20, 0))) div CAST({total} AS DECIMAL(20, 0))")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("bigint").alias("value"), F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """How each source of a language differs from the others and from the language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of ASCII letters, in lower case, and other non-ASCII characters; a
    language keeps those in at least ``least_docs`` of its documents. A term's share in
    a source, and likewise in the language, is ``1 + floor(1e9 * (count + 5) / (all + 5 * terms))``.
    Part ``pair`` has a row for each other source of the language (``item``) with the
    sum of differences in share over all terms. Part ``term`` has the ``top`` terms that
    are more frequent in the source than in the language, with the difference. Ranks
    count from 1, by falling value and then by item.

    Null texts, languages and sources count as ''. Rows that repeat count each time. A
    source without a term is compared, too, and where a language keeps no term all
    its sources are at distance 0. No rows give none.
    """
    ship_code()
    sc = docs.sparkSession.sparkContext
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = texts.mapInArrow(count_terms, "lang string, source string, term string, n bigint, docs bigint")
    counts = saved(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least_docs)
    # Neighbours in this order have similar counts, so that their subtrees are often the same.
    terms = with_row_index(saved(terms.drop("docs")), ["lang", F.desc("lang_n"), "term"], "term_id")
    kept = saved(counts.drop("docs").join(terms, ["lang", "term"]))

    # One row for each source of a language. The result has a row for each pair of them, so they are few enough to be known everywhere.
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = texts.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = saved(groups.join(sizes, "lang", "left").na.fill(0))
    names, totals = {}, {}
    for lang, rows in groups.orderBy("lang", "source").toPandas().groupby("lang"):
        names[lang] = rows["source"].tolist()
        totals[lang] = (rows["total"] + SMOOTHING * rows["terms"]).to_numpy(np.int64)
    shared = sc.broadcast((names, totals))
    width = max(16, BLOCK_LEAVES // max(map(len, names.values()), default=1))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        lang = block["lang"].iloc[0]
        names, totals = shared.value[0][lang], shared.value[1][lang]
        ids, column = np.unique(block["term_id"], return_inverse=True)
        table = np.zeros((len(names), len(ids)), np.int64)
        table[pd.Index(names).get_indexer(block["source"]), column] = block["n"]
        forest = Forest(table)
        out = []
        for one in range(len(names) - 1):
            others = np.arange(one + 1, len(names))
            out.append(pd.DataFrame({"lang": lang, "source": names[one], "item": names[one + 1 :], "value": forest.distances(one, others, totals)}))
        return pd.concat(out) if out else pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})

    blocks = kept.select("lang", "source", "term_id", "n").groupBy("lang", F.floor(F.col("term_id") / width).alias("block"))
    apart = blocks.applyInPandas(compare, "lang string, source string, item string, value bigint")
    apart = saved(apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    apart = apart.union(apart.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(apart, ["lang", "source", "item"], "left").na.fill(0, ["value"])

    own = kept.join(F.broadcast(groups), ["lang", "source"])
    own = own.withColumn("value", _share("n", f"total + {SMOOTHING} * terms") - _share("lang_n", f"lang_total + {SMOOTHING} * terms"))
    telling = _ranked(own.where("value > 0").withColumnRenamed("term", "item"), "term").where(F.col("rank") <= top)
    return _ranked(pairs, "pair").union(telling)
