"""Toxicity by a weighted lexicon that survives disguised spelling.

Texts are folded first: case, look-alike letters of other scripts and digits used
as letters disappear. One Aho-Corasick automaton then finds all entries of the
lexicon at the start of words, and the phrases in which such a word is harmless.
The weights of what remains are added up, normalised by length, and turned into
a probability. Weights and probability are learned from labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecut.llm.components import saved
from linecut.session import ship_code

#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {"а": "a", "в": "b", "е": "e", "ё": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
              "х": "x", "і": "i", "ї": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k",
              "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i"}
#: Digits and signs used for letters. The letter l joins 1 and i, which are used for each other.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "l": "i"}
#: Characters that split words invisibly.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
#: Phrases in which a word of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "pathetic fallacy", "worthless cheque", "pond scum")
#: At most so many labelled documents are read to learn from, chosen by hash.
MOST_LABELLED = 20_000
#: Lengths of word beginnings that an entry may have. Shorter words are entries only as a whole.
PREFIXES = range(4, 9)
SHORT_WORDS = range(2, 4)

_TABLE = {i: " " for i in range(128) if not chr(i).isalnum()}
_TABLE |= {ord(c): " " for c in "«»“”„‘’…–—·•\u0085\u00a0\u2028\u2029"}
_TABLE |= {ord(a): b for a, b in (HOMOGLYPHS | SUBSTITUTES).items()} | {ord(c): None for c in INVISIBLE}
_TABLE |= {i: chr(i - 0xFEE0).lower().translate(_TABLE) for i in range(0xFF01, 0xFF5F)}  # full-width forms


def fold(text: str | None) -> str:
    """The text with disguises removed and every sign between words turned into a space."""
    return f" {(text or '').lower().translate(_TABLE)} "


@dataclass(frozen=True)
class ToxicityModel:
    """Folded word beginnings with their weights, and how a normalised sum becomes a probability.

    A whole word ends with a space. The offset is negative, so that a text without any of them is not toxic.
    """

    weights: dict[str, float]
    slope: float = 1.0
    offset: float = -6.0
    exceptions: tuple[str, ...] = EXCEPTIONS


class Matcher:
    """Finds lexicon entries with one pass over a text."""

    def __init__(self, model: ToxicityModel):
        import ahocorasick

        self.found = ahocorasick.Automaton()
        for entry, weight in model.weights.items():
            self.found.add_word(f" {entry}", (len(entry), weight))
        for phrase in model.exceptions:
            self.found.add_word(fold(phrase), (len(phrase), None))
        self.ready = len(self.found) > 0
        if self.ready:
            self.found.make_automaton()

    def __call__(self, text: str | None) -> tuple[float, int]:
        """Sum of weights over the words that match, divided by a factor that grows slowly with length; number of such words."""
        folded = fold(text)
        words: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (length, weight) in self.found.iter(folded) if self.ready else ():
            if weight is None:
                harmless.append((end - length, end))
            else:
                start = end - length + 1
                words[start] = max(weight, words.get(start, 0.0))
        kept = [w for at, w in words.items() if not any(a <= at < b for a, b in harmless)]
        return sum(kept) / math.log2(2 + len(folded) / 2000), len(kept)


def is_held_out(folds: int, doc_id: str = "doc_id") -> Column:
    """Whether the remainder of the CRC-32 of the id, as text, is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def _beginnings(text: str) -> set[str]:
    words = set(fold(text).split())
    return {w[:k] for w in words for k in PREFIXES if len(w) >= k} | {f"{w} " for w in words if len(w) in SHORT_WORDS}


def choose_entries(toxic: list[set[str]], weights: dict[str, float], least: int) -> dict[str, float]:
    """The entries that are needed to find two words in each toxic text, most frequent first.

    Words that only accompany the telling ones, as in copies of one toxic text, add nothing and are left out.
    """
    support = Counter(p for found in toxic for p in found)
    having: dict[str, list[int]] = {}
    for i, found in enumerate(toxic):
        for p in found:
            having.setdefault(p, []).append(i)
    hits, chosen = [0] * len(toxic), {}
    for p in sorted(support, key=lambda p: (-support[p], -len(p), p)):
        if any(p.startswith(q) or q.startswith(p) for q in chosen):
            continue
        if sum(hits[i] < 2 for i in having[p]) >= least:
            chosen[p] = weights[p]
            for i in having[p]:
                hits[i] += 1
    return chosen


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most about ``most`` labelled documents are read. Rows without an id, text or
    label don't count. Equal texts count once, as toxic if one of their labels says so.
    Without toxic examples, or words that tell them from others, the lexicon is empty
    and nothing is toxic.
    """
    ship_code()
    marks = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    share = min(1.0, most / max(1, marks.count()))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) < int(share * (1 << 30)))
    labelled = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    sample = saved(labelled.groupBy("text").agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad:
        return ToxicityModel({})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                seen[toxic == 1].update(_beginnings(text))
        entries = list(seen[1])
        yield pa.record_batch([pa.array(entries, pa.string()), pa.array([seen[1][p] for p in entries], pa.int64()), pa.array([0] * len(entries), pa.int64())], ["p", "bad", "good"])
        entries = list(seen[0])
        yield pa.record_batch([pa.array(entries, pa.string()), pa.array([0] * len(entries), pa.int64()), pa.array([seen[0][p] for p in entries], pa.int64())], ["p", "bad", "good"])

    totals = sample.mapInArrow(count, "p string, bad bigint, good bigint").groupBy("p").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    weight = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    least = max(3, bad // 100)
    telling = totals.where(F.col("bad") >= least).select("p", weight.alias("w")).where("w > 2.5")
    weights = {r["p"]: r["w"] for r in telling.collect()}
    toxic = [{p for p in _beginnings(r["text"]) if p in weights} for r in sample.where("toxic = 1").select("text").toLocalIterator()]
    lexicon = choose_entries(toxic, weights, max(3, bad // 200))
    if not lexicon:
        return ToxicityModel({})

    points = score_texts(sample, ToxicityModel(lexicon), ["toxic"]).select("evidence", "toxic").toPandas()
    points = points.sort_values(["evidence", "toxic"])  # sums then come out the same in any partitioning
    slope, offset = _logistic(points["evidence"].to_numpy(), points["toxic"].to_numpy(float))
    return ToxicityModel(lexicon, slope, min(offset, -0.1)) if slope > 0 else ToxicityModel({})


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve with both classes weighing the same and a weak pull towards a flat one."""
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    a, features = np.zeros(2), np.stack([x, np.ones_like(x)], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ a, -30, 30)))
        gradient = features.T @ (weight * (p - y)) + 1e-4 * a
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(2)
        a -= np.linalg.solve(curve, gradient)
    return float(a[0]), float(a[1])


def score_texts(docs: DataFrame, model: ToxicityModel, keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``score`` (0 to 1), ``n_hits`` (words of the lexicon) and ``evidence`` (their normalised sum).

    Every row gives one row. A null or empty text has no hits and the lowest score.
    """
    ship_code()
    keep = list(keep)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema), "score double, n_hits bigint, evidence double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = Matcher(model)
        for batch in batches:
            found = [match(text.as_py()) for text in batch.column("text")]
            evidence = np.array([e for e, _ in found], float)
            score = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.offset, -30, 30)))
            columns = [*(batch.column(c) for c in keep), pa.array(score), pa.array([n for _, n in found], pa.int64()), pa.array(evidence)]
            yield pa.record_batch(columns, [*keep, "score", "n_hits", "evidence"])

    return docs.select(*keep, "text").mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``limit``, all columns unchanged."""
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = Matcher(model)
        for batch in batches:
            evidence = np.array([match(text.as_py())[0] for text in batch.column("text")], float)
            score = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.offset, -30, 30)))
            yield batch.filter(pa.array(score < limit))

    return docs.mapInArrow(run, docs.schema)
