"""How filters interact: what each removes in any order, and what only it removes.

A document is reduced to the set of filters that it fails. There are few such sets,
so a part of the corpus becomes a small table of cells with their numbers of
documents. A Gray code visits every subset of the filters by switching one filter at
a time: each cell counts how many active filters it fails, and only cells that reach
or leave zero change the number of survivors. All orders of the filters are then
differences between two of the stored states.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecut.llm.components import saved
from linecut.session import ship_code

#: The filters, in the order of their bits. The last one looks at other documents, the others at the text alone.
FILTERS = {
    "A": "under 200 words",
    "B": "less than half of the words are distinct",
    "C": "over 2% capital letters",
    "D": "holds one of #$%&*|",
    "E": "equal to the text of a document with a smaller id",
}
MEASURES = ("n", "good", "toxic")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_REPORT = (
    "part string, filter_order string, step int, filter string, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def text_failures(text: Column, words: Column) -> Column:
    """Bits of the filters that look at the text alone. ``words`` are its words."""
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    failed = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((f.cast("int") * (1 << k) for k, f in enumerate(failed)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` (the source) and ``failed`` (a bit for each failed filter): ``n`` documents, those labelled ``good`` and ``toxic``.

    Equal texts fail the same filters but for the last one, which spares only the
    first of them. So copies are counted, not compared, however many there are.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    rows = rows.select("doc_id", "part", text_failures(F.col("text"), F.col("words")).alias("failed"), F.sha2("text", 256).alias("own"))
    marks = labels.groupBy(F.col("doc_id").alias("marked")).agg(
        *(F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic")))
    )
    marked = rows.join(marks, F.col("doc_id") == F.col("marked"), "left").na.fill(0, ["good", "toxic"])
    same = ["own", "doc_id", "part", "failed", "good", "toxic"]
    seen = saved(marked.groupBy(*same).agg(F.count(F.lit(1)).alias("n")))
    first = seen.groupBy("own").agg(F.min(F.struct(F.isnull("doc_id"), *same[1:], "n")).alias("f")).select("f.*")
    last = 1 << (len(FILTERS) - 1)

    def cells(df: DataFrame, failed: Column, sign: int) -> DataFrame:
        sums = [F.sum(sign * F.col("n") * weight).alias(name) for weight, name in ((F.lit(1), "n"), (F.col("good"), "good"), (F.col("toxic"), "toxic"))]
        return df.groupBy("part", failed.alias("failed")).agg(*sums)

    copies = F.col("failed") + last
    parts = cells(seen, copies, 1).union(cells(first, copies, -1)).union(cells(first, F.col("failed"), 1))
    return parts.groupBy("part", "failed").agg(*(F.sum(m).alias(m) for m in MEASURES)).where("n > 0")


def survivors(failed: np.ndarray, weights: np.ndarray, filters: int) -> np.ndarray:
    """For each subset of the filters, as bits, the sums of ``weights`` over the cells that pass all of them."""
    states = np.zeros((1 << filters, weights.shape[1]), np.int64)
    states[0] = alive = weights.sum(axis=0)
    active_failures = np.zeros(len(failed), np.int64)
    subset = 0
    for step in range(1, 1 << filters):
        switched = (step & -step).bit_length() - 1
        subset ^= 1 << switched
        passed = active_failures == 0
        active_failures += (failed >> switched & 1) * (1 if subset >> switched & 1 else -1)
        change = (active_failures == 0).astype(np.int64) - passed
        states[subset] = alive = alive + change @ weights
    return states


def orders_report(part: str, states: np.ndarray, names: str) -> pd.DataFrame:
    """A row for each order of the filters and each step in it."""
    everything = len(states) - 1
    rows = []
    shapley = dict.fromkeys(names, 0)
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            after = before | bit
            removed, good, toxic = (states[before] - states[after]).tolist()
            failing = states[0, 0] - states[bit, 0]
            unique = states[everything ^ bit, 0] - states[everything, 0]
            rows.append((part, "".join(order), step, name, states[after, 0], removed, failing - removed, unique, good, toxic))
            shapley[name] += removed
            before = after
    report = pd.DataFrame(rows, columns=[f.split()[0] for f in _REPORT.split(", ")[:-1]])
    return report.assign(shapley=report["filter"].map(shapley))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source, order of :data:`FILTERS` and step in it, what the step's filter does to the documents that are left.

    ``docs`` has ``doc_id``, ``text`` and ``source``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. Columns: ``part`` (the
    source), ``filter_order``, ``step``, ``filter``, ``kept`` (documents after the
    step), ``removed`` (by it), ``redundant`` (fail the filter but were gone before),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed
    with that label) and ``shapley`` (what the filter removes, summed over all orders).

    A null text is empty and a null source is ''. An id with several labels is good,
    or toxic, if one of them says so. Rows that repeat id, text and source share their
    fate; a row without an id comes after all others with its text. No rows give none.
    """
    ship_code()
    names = "".join(FILTERS)

    def report(cells: pd.DataFrame) -> pd.DataFrame:
        states = survivors(cells["failed"].to_numpy(np.int64), cells[list(MEASURES)].to_numpy(np.int64), len(names))
        return orders_report(cells["part"].iloc[0], states, names)

    return failure_cells(docs, labels).groupBy("part").applyInPandas(report, _REPORT)
