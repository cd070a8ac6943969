"""Score texts with a context tree over bytes, weighted over all depths.

A byte is eight binary decisions. For each decision and each context of 0 to
``DEPTH`` preceding bytes the corpus gives counts of zeros and ones, and with them
a Krichevsky-Trofimov estimate. Context-tree weighting mixes the estimates of all
depths, by how well each would have coded the corpus.

Spark counts byte sequences over the whole corpus, and the tree stays a table of
them that grows with it. All sequences with the same ``NEAR`` bytes before the coded
one lie in one partition, which weighs its branches by itself. Only the shorter
contexts, at most 256**(NEAR - 1) whatever the corpus size, are weighed in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecut.llm.components import saved
from linecut.llm.textbytes import LOWER, SpanHasher, chunks, mix, word_spans
from linecut.session import ship_code

DEPTH = 5
#: Branches of the tree are dealt out by so many bytes before the coded one.
NEAR = 3
#: A decision made less often in a context counts as one more branch of the shorter context, with all others like it.
LEAST = 2
#: Bytes of text for each partition of the tree.
PART_BYTES = 1 << 25
#: So many of the most frequent byte sequences at most are looked up in the tasks; the others are joined.
FREQUENT_BYTES = 500_000
#: Words with at least this share of all tokens are looked up in the tasks; the others are joined.
FREQUENT = 1 << 17
#: Distinct items a task gathers before it hands them on.
GATHERED = 4_000_000
RESULTS = ("n_bytes", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def padded(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased texts with ``depth`` zero bytes before and after each; where the coded bytes (text and one zero as its end) lie, and each text's first."""
    rows = len(offsets) - 1
    out = np.zeros(len(data) + depth * (rows + 1), np.uint8)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    out[np.arange(len(data)) + depth * (row + 1)] = LOWER[data]
    first = offsets + np.arange(rows + 1)
    place = np.arange(first[-1]) + np.repeat(depth + (depth - 1) * np.arange(rows), np.diff(first))
    return out, place, first


def _tally(pieces: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*pieces, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counted(batches: Iterator[pa.RecordBatch], items) -> Iterator[pa.RecordBatch]:
    """Distinct items of all texts with their counts; memory stays bounded, so a key may come more than once."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def batch_of(pieces):
        keys, counts = _tally(pieces)
        return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    for batch in batches:
        for _, data, offsets in chunks(batch):
            keys, counts = np.unique(items(data, offsets), return_counts=True)
            held.append((keys, counts.astype(np.int64)))
            size += len(keys)
            if size > GATHERED:
                held = [_tally(held)]
                size = len(held[0][0])
                if 2 * size > GATHERED:
                    yield batch_of(held)
                    held, size = [], 0
    if held:
        yield batch_of(held)


def byte_keys(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """For each coded byte: itself in the lowest 8 bits, above it the bytes before, nearest first."""
    text, place, _ = padded(data, offsets, depth)
    keys = np.zeros(len(place), np.uint64)
    for k in range(depth + 1):
        keys |= text[place - k].astype(np.uint64) << np.uint64(8 * k)
    return keys


def word_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    data = LOWER[data]
    starts, ends, _ = word_spans(data, offsets)
    return SpanHasher(data)(starts, ends)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series at x + 8."""
    y = x + 8
    low = np.ones_like(x)
    for k in range(8):
        low *= x + k
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(low)


def _kt_code(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the probability that the estimate gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _firsts(ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))


def _weigh(ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, levels: int, below: tuple[np.ndarray, ...] | None = None) -> tuple[list, tuple]:
    """Bottom up through ``levels`` depths: how well each codes what it has seen, against all that lies below it.

    ``ids`` are sorted: the decision (the bits so far after a leading 1), then the
    bytes before, nearest first, so that a shift by 8 gives the next shorter context.
    ``below`` has, for each, the code and counts of the longer contexts that are kept.
    Gives the estimates of each depth, and ids, counts and ``below`` of the next one.
    """
    out = []
    for _ in range(levels):
        total = _kt_code(zeros, ones)
        own = rest = (ones + 0.5) / (zeros + ones + 1)
        stop = np.ones(len(ids))
        if below is not None:
            deeper, kept_zeros, kept_ones = below
            left_zeros, left_ones = zeros - kept_zeros, ones - kept_ones
            rest = (left_ones + own) / (left_zeros + left_ones + 1)
            both = np.logaddexp(total, deeper + _kt_code(left_zeros, left_ones)) - np.log(2)
            stop = np.exp(total - np.log(2) - both)
            total = both
        kept = zeros + ones >= LEAST
        shorter = ids >> np.uint64(8)
        first = _firsts(shorter)
        out.append((own, stop, rest, kept, np.repeat(np.arange(len(first)), np.diff(first, append=len(ids)))))
        below = tuple(np.add.reduceat(np.where(kept, x, 0.0), first) for x in (total, zeros, ones))
        ids, zeros, ones = shorter[first], np.add.reduceat(zeros, first), np.add.reduceat(ones, first)
    return out, (ids, zeros, ones, *below)


def _blend(estimates: list, sure: np.ndarray, open_: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Top down: what the depths so far give to a one, the weight left to longer contexts, and the probability of a one."""
    for own, stop, rest, kept, parent in reversed(estimates):
        sure, open_, shorter = sure[parent] + open_[parent] * stop * own, open_[parent] * (1 - stop), one[parent]
        one = np.where(kept, sure + open_ * rest, shorter)
    return sure, open_, one


def _bits(keys: np.ndarray, n: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each of a byte's eight bits: sorted ids as in ``_weigh``, their zeros and ones, and for each key its id's index and its bit."""
    path = np.zeros(len(keys), np.uint64)
    for k in range(1, depth + 1):
        path = path << np.uint64(8) | (keys >> np.uint64(8 * k)) & np.uint64(255)
    for bit in range(8):
        node = np.uint64(1 << bit) | (keys & np.uint64(255)) >> np.uint64(8 - bit)
        ids = node << np.uint64(8 * depth) | path
        order = np.argsort(ids, kind="stable")
        first = _firsts(ids[order])
        index = np.empty(len(keys), np.int64)
        index[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(keys)))
        is_one = (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
        zeros, ones = (np.add.reduceat(np.where(is_one == b, n, 0.0)[order], first) for b in (False, True))
        yield ids[order][first], zeros, ones, index, is_one


def _part(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``key``, ``n`` and ``used`` of a whole partition."""
    rows = [[b.column(c).to_numpy() for c in ("key", "n", "used")] for b in batches if b.num_rows]
    key, n, used = (np.concatenate(x) for x in zip(*rows, strict=True)) if rows else (np.zeros(0, np.int64),) * 3
    return key.view(np.uint64), n.astype(float), used


def code_bytes(counts: DataFrame, depth: int = DEPTH, parts: int = 1) -> DataFrame:
    """``key``, ``used`` and ``code``, log10 of the probability of a byte after the bytes before it, for each distinct key.

    ``counts`` has keys as in ``byte_keys`` with ``n``, how often each occurs in the
    corpus (0 for one that is only looked up), and ``used``; rows of a key are summed.
    """
    ship_code()
    near = min(NEAR, depth)
    context = F.shiftright("key", 8).bitwiseAND((1 << (8 * near)) - 1)
    table = counts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("used").alias("used"))
    table = saved(table.repartition(parts, context).select("key", "n", "used"))
    names = ["id", "zeros", "ones", "code", "kept_zeros", "kept_ones"]

    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, _ = _part(batches)
        for ids, zeros, ones, _, _ in _bits(keys, n, depth) if len(keys) else ():
            _, (ids, *sums) = _weigh(ids, zeros, ones, depth - near + 1)
            yield pa.record_batch([pa.array(x) for x in (ids.view(np.int64), *sums)], names)

    sums = table.mapInArrow(up, "id bigint, " + ", ".join(f"{c} double" for c in names[1:]))
    short = sums.groupBy("id").agg(*(F.sum(c).alias(c) for c in names[1:])).toArrow().sort_by("id")
    short_ids, zeros, ones, *below = (short[c].to_numpy() for c in names)
    short_ids = short_ids.astype(np.uint64)
    state = (np.zeros(0),) * 3
    if len(short_ids):
        state = _blend(_weigh(short_ids, zeros, ones, near, tuple(below))[0], np.zeros(1), np.ones(1), np.full(1, 0.5))
    shared = counts.sparkSession.sparkContext.broadcast((short_ids, *state))

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, used = _part(batches)
        if not len(keys):
            return
        short_ids, *state = shared.value
        code = np.zeros(len(keys))
        for ids, zeros, ones, index, is_one in _bits(keys, n, depth):
            estimates, (ids, *_) = _weigh(ids, zeros, ones, depth - near + 1)
            at = np.searchsorted(short_ids, ids)
            one = _blend(estimates, *(x[at] for x in state))[2][index]
            code += np.log10(np.where(is_one, one, 1 - one))
        yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(used), pa.array(code)], ["key", "used", "code"])

    return saved(table.mapInArrow(down, "key bigint, used bigint, code double"))


def _next(at: np.ndarray, size: int) -> np.ndarray:
    return (at + 1) & (size - 1)


def _place(keys: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def lookup_table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative keys and their values in a table at most half full; a key whose place is taken has the next free one.

    The table is two plain arrays, so tasks can read it wherever they run.
    """
    size = 1 << max(1, int(2 * len(keys)).bit_length())
    table, held = np.full(size, -1, np.int64), np.zeros(size)
    at = _place(keys, size)
    while len(keys):
        free = table[at] < 0
        table[at[free]] = keys[free]
        put = table[at] == keys
        held[at[put]] = values[put]
        keys, values, at = keys[~put], values[~put], _next(at[~put], size)
    return table, held


def look_up(table: np.ndarray, held: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are known, and their values (0 for the others)."""
    at = _place(keys, len(table))
    found = table[at]
    todo = np.flatnonzero((found != keys) & (found >= 0))
    while len(todo):
        at[todo] = _next(at[todo], len(table))
        found = table[at[todo]]
        todo = todo[(found != keys[todo]) & (found >= 0)]
    known = table[at] == keys
    return known, np.where(known, held[at], 0.0)


def score_texts(docs: DataFrame, training: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``docs`` without ``text``, with ``n_bytes``, ``score``, ``bits_per_byte`` and the figures of a word model for comparison.

    ``score`` is log10 of the probability that a tree learned from ``training``
    gives to the text, A-Z lower-cased, and its end; ``bits_per_byte`` is the same
    as a code length. The word model gives each token (words and one end) the
    probability (c + 0.1) / (N + 0.1 (V + 1)), c being its count, N all tokens and V
    distinct ones in ``training``: ``n_tokens``, ``n_known`` (c > 0), ``train_tokens``
    (N) and ``base_score`` (sum of log10). Every row gives one row; null texts are empty.
    Columns of ``docs`` named like a result are replaced.
    """
    ship_code()
    sc = docs.sparkSession.sparkContext
    ends, size = training.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    size += docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]

    def sequences(df: DataFrame) -> DataFrame:
        return df.select("text").mapInArrow(lambda it: _counted(it, lambda d, o: byte_keys(d, o, depth)), "key bigint, n bigint")

    none = F.lit(0).cast("bigint")
    counts = sequences(training).select("key", "n", none.alias("used")).union(sequences(docs).select("key", none, "n"))
    codes = code_bytes(counts, depth, 1 + size // PART_BYTES)
    grade = F.floor(F.log2("used") * 16)
    grades = sorted(codes.where("used > 0").groupBy(grade.alias("grade")).count().collect(), reverse=True)
    room = np.cumsum([g["count"] for g in grades]) <= FREQUENT_BYTES
    common = codes.where((F.col("used") > 0) & grade.isin([g["grade"] for g, fits in zip(grades, room, strict=True) if fits])).select("key", "code").toArrow()
    words = saved(training.select("text").mapInArrow(lambda it: _counted(it, word_keys), "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")))
    distinct, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, total = distinct + (ends > 0), total + ends
    often = words.where(F.col("n") * FREQUENT >= total).orderBy("key").toPandas()
    shared = sc.broadcast((lookup_table(common["key"].to_numpy(), common["code"].to_numpy()), often["key"].to_numpy(np.int64), often["n"].to_numpy(np.int64)))

    others = [c for c in docs.columns if c.lower() not in {"text", *RESULTS}]
    measures = "n_bytes bigint, often_code double, n_tokens bigint, often_known bigint, often_score double, rare array<bigint>, rare_bytes array<bigint>"
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema), measures])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, keys, counts = shared.value
        value = np.log10(counts + 0.1)
        for batch in batches:
            for part, data, offsets in chunks(batch):
                low = LOWER[data]
                starts, stops, first = word_spans(low, offsets)
                own = SpanHasher(low)(starts, stops).view(np.int64)
                at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
                known = keys[at] == own if len(keys) else np.zeros(len(own), bool)
                sums = np.concatenate([[0], np.cumsum(np.where(known, value[at], 0.0) if len(keys) else np.zeros(len(own)))])
                so_far = np.concatenate([[0], np.cumsum(known)])
                left = (first - so_far[first]).astype(np.int32)
                coded = byte_keys(data, offsets, depth).view(np.int64)
                begin = offsets + np.arange(len(offsets))  # each text is followed by its end
                common, code = look_up(*table, coded)
                missing = np.concatenate([[0], np.cumsum(~common)])[begin].astype(np.int32)
                columns = [
                    *(part.column(c) for c in others),
                    pa.array(np.diff(offsets)),
                    pa.array(np.add.reduceat(code, begin[:-1])),
                    pa.array(np.diff(first) + 1),
                    pa.array(so_far[first[1:]] - so_far[first[:-1]]),
                    pa.array(sums[first[1:]] - sums[first[:-1]]),
                    pa.ListArray.from_arrays(pa.array(left), pa.array(own[~known])),
                    pa.ListArray.from_arrays(pa.array(missing), pa.array(coded[~common])),
                ]
                yield pa.record_batch(columns, [*others, "n_bytes", "often_code", "n_tokens", "often_known", "often_score", "rare", "rare_bytes"])

    rows = saved(docs.select(*others, "text").mapInArrow(run, schema)).withColumn("_row", F.monotonically_increasing_id())
    rare = rows.select("_row", F.explode("rare").alias("key")).join(words, "key", "left").select(
        "_row", F.col("n").isNotNull().cast("int").alias("known"), F.log10(F.coalesce("n", F.lit(0)) + 0.1).alias("value"), F.lit(0.0).alias("code")
    )
    rare_bytes = rows.select("_row", F.explode("rare_bytes").alias("key")).join(codes, "key").select("_row", F.lit(0), F.lit(0.0), "code")
    rare = rare.union(rare_bytes).groupBy("_row").agg(F.sum("known").alias("_known"), F.sum("value").alias("_sum"), F.sum("code").alias("_code"))
    score = F.col("often_code") + F.coalesce("_code", F.lit(0.0))
    known = F.col("often_known") + F.coalesce("_known", F.lit(0)) + int(ends > 0)
    base = F.col("often_score") + F.coalesce("_sum", F.lit(0.0)) + float(np.log10(ends + 0.1)) - F.col("n_tokens") * float(np.log10(total + 0.1 * (distinct + 1)))
    return rows.join(rare, "_row", "left").select(
        *others,
        "n_bytes",
        "n_tokens",
        known.cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        score.alias("score"),
        (-score / np.log10(2) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )
