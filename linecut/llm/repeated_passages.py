"""Remove long passages that occur more than once in a corpus, byte for byte.

Every string of ``length`` bytes is filed under its anchor: the part of ``gram``
bytes in it whose hash is least. Equal strings have equal anchors, so each anchor's
strings can be compared apart from all others. Neighbouring strings mostly share
their anchor and form a run.

An anchor that occurs once holds nothing that repeats. A run that occurs twice, as inside
a copied passage, repeats as a whole. Where runs with one anchor differ, one text of each
goes to a shard. Each shard builds a suffix array by induced sorting and its permuted
common prefixes: strings that share ``length`` bytes are neighbours there.

At the edges of a passage that very many texts share, runs with one anchor all differ, and they
would fill one shard. They are filed again under longer anchors, which tell more of
them apart, and so on, up to anchors as long as the strings themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecut.llm.components import saved
from linecut.llm.suffix_array import permuted_common_prefixes, suffix_array
from linecut.llm.textbytes import SpanHasher, chunks
from linecut.session import new_run_dir, ship_code

#: Part of a repeated string that is hashed to file it; at most half of it.
GRAM = 200
#: Different runs with one anchor that a shard compares; more are filed again under longer anchors.
MANY = 4096
#: Anchors are sent to all tasks if at most so many repeat; else their runs are shuffled.
MOST_ANCHORS = 1_000_000
#: Text sorted at once in a shard; the runs of one anchor stay together.
SHARD_BYTES = 4 << 20
#: Most bits of a table that tells tasks which runs to send. A table that is too small costs time, never results.
MOST_BITS = 1 << 30
RESULTS = ("n_bytes", "n_removed", "n_spans", "kept_bytes")


def anchored(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor: first and last start, the anchor's hash, and a hash of the run's text and the anchor's place in it."""
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    hasher = SpanHasher(data)
    at = np.arange(len(data) - gram + 1)
    hashes = hasher(at, at + gram)
    bits = np.uint64(int(len(data)).bit_length())
    least = (hashes >> bits << bits) | at.astype(np.uint64)
    span, have = length - gram + 1, 1
    while 2 * have <= span:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    if have < span:
        least = np.minimum(least[: len(least) - (span - have)], least[span - have :])
    place = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    inside = np.zeros(len(place) + 1, np.int8)  # whether a string that starts here ends in the same text
    long = np.flatnonzero(np.diff(offsets) >= length)
    inside[offsets[long]] = 1
    inside[offsets[long + 1] - length + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | ~inside[:-1]
    new[offsets[long]] = True
    first = np.flatnonzero(new & inside)
    ends = np.ones(len(place), bool)
    ends[:-1] = new[1:] | ~inside[1:]
    last = np.flatnonzero(ends & inside)
    own = hasher(first, last + length) + (place[first] - first).astype(np.uint64)
    return first, last, hashes[place[first]], own


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A table with one bit set for each ``key``, 16 times as large as their number, in whole words, up to ``MOST_BITS``."""
    bits = 1 << min(MOST_BITS, max(1 << 12, 16 * keys.count())).bit_length() - 1
    bit = F.col("key").bitwiseAND(bits - 1)
    words = keys.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(key & 63))")).alias("bits"))
    found = words.toPandas()
    table = np.zeros(bits // 64, np.int64)
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table


def _has(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    bit = key & (64 * len(table) - 1)
    return (table[bit >> 6] >> (bit & 63)) & 1 == 1


def repeated_starts(texts: list[bytes], firsts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its first ``firsts`` positions begin a string of ``length`` bytes that begins at another one, too."""
    joined = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)
    text = np.where(joined == 255, 1, joined + 2).astype(np.uint8)  # UTF-8 has no byte above 0xF4
    text = np.concatenate([text, np.zeros(1, np.uint8)])
    begin = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    order = suffix_array(text)
    shared = permuted_common_prefixes(text, order)
    group = np.empty(len(text), np.int64)
    group[order] = np.cumsum(shared[order] < length)
    weight = np.zeros(len(text), np.int64)
    for at, first in zip(begin, firsts, strict=False):
        weight[at : at + first] = 1
    times = np.bincount(group, weight)[group]
    return [times[at : at + first] > 1 for at, first in zip(begin, firsts, strict=False)]


def _runs(flags: np.ndarray) -> list[int]:
    """First and last position of every run, one after the other."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.stack([np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1], 1).ravel().tolist()


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a compressed table in the shared folder, of which later steps read only the columns they need."""
    path = new_run_dir(df.sparkSession, "passages")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def file_runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """``texts`` with the runs of each text in the lists ``first``, ``last``, ``anchor`` and ``own``."""
    names = ["first", "last", "anchor", "own"]
    given = texts.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch):
                first, last, anchor, own = anchored(data, offsets, length, gram)
                cut = np.searchsorted(first, offsets)
                begin = np.repeat(offsets[:-1], np.diff(cut))
                lists = (first - begin, last - begin, anchor.view(np.int64), own.view(np.int64))
                lists = [pa.ListArray.from_arrays(pa.array(cut.astype(np.int32)), pa.array(x)) for x in lists]
                yield pa.record_batch([*part.columns, *lists], [*given, *names])

    return _written(texts.mapInArrow(scan, f"{fields}, " + ", ".join(f"{n} array<bigint>" for n in names)))


def chosen_runs(filed: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``own`` and ``text`` of the runs in ``kinds``, each taken from its ``row``, and perhaps of a few others."""
    keys = kinds.select(F.col("own").bitwiseXOR(F.col("row")).alias("key"))
    table = filed.sparkSession.sparkContext.broadcast(_bit_table(keys))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, *lists in zip(*(batch.column(c) for c in ("row", "text", "first", "size", "anchor", "own")), strict=True):
                first, size, anchor, own = (x.values.to_numpy() for x in lists)
                keep = np.flatnonzero(_has(table.value, own ^ row.as_py()))
                keep = keep[np.unique(own[keep], return_index=True)[1]]
                if len(keep):
                    raw = text.as_py()
                    found = [raw[a : a + n] for a, n in zip(first[keep].tolist(), size[keep].tolist(), strict=True)]
                    yield pa.record_batch([pa.array(anchor[keep]), pa.array(own[keep]), pa.array(found, pa.binary())], ["anchor", "own", "text"])

    size = F.transform(F.arrays_zip("first", "last"), lambda r: r["last"] - r["first"] + length)
    return filed.select("row", "text", "first", size.alias("size"), "anchor", "own").mapInArrow(choose, "anchor bigint, own bigint, text binary")


def compared(pieces: DataFrame, length: int) -> DataFrame:
    """For each run (``own``) the first and last start (``a``, ``b``) of strings in it that other runs of its anchor hold, too, by suffix arrays."""

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, bytes] = {}
        size, current = 0, None

        def done() -> pa.RecordBatch:
            owns, pairs = [], []
            if len(held) > 1:
                firsts = np.array([len(text) - length + 1 for text in held.values()])
                for own, flags in zip(held, repeated_starts(list(held.values()), firsts, length), strict=True):
                    found = _runs(flags)
                    owns += [own] * (len(found) // 2)
                    pairs += found
            return pa.record_batch([pa.array(owns, pa.int64()), pa.array(pairs[::2], pa.int64()), pa.array(pairs[1::2], pa.int64())], ["own", "a", "b"])

        for batch in batches:
            for anchor, own, text in zip(*(batch.column(c).to_pylist() for c in ("anchor", "own", "text")), strict=True):
                if anchor != current and size > SHARD_BYTES:
                    yield done()
                    held, size = {}, 0
                current = anchor
                if own not in held:
                    held[own] = text
                    size += len(text)
        yield done()

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(shard, "own bigint, a bigint, b bigint")


def repeated_runs(filed: DataFrame, length: int, gram: int) -> DataFrame:
    """``row`` with the ``first`` and ``last`` start of strings that occur more than once among the filed texts."""
    runs = filed.select("row", F.inline(F.arrays_zip("first", "last", "anchor", "own")))
    anchors = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("own").alias("least"), F.max("own").alias("most"))
    anchors = saved(anchors.where("n > 1").select("anchor", (F.col("least") == F.col("most")).alias("equal")))
    if anchors.count() <= MOST_ANCHORS:
        anchors = F.broadcast(anchors)
    repeated = runs.join(anchors, "anchor")
    out = repeated.where("equal").select("row", "first", "last")

    # Of runs that differ, each distinct one is compared once. One that occurs twice repeats as a whole.
    mixed = repeated.where("NOT equal")
    kinds = saved(mixed.groupBy("anchor", "own").agg(F.count(F.lit(1)).alias("n"), *(F.min(c).alias(c) for c in ("row", "first"))))
    many = saved(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > MANY))
    few, hot = kinds.join(many, "anchor", "left_anti"), kinds.join(many, "anchor", "left_semi")
    marks = filed.sparkSession.createDataFrame([], "own bigint, a bigint, b bigint")
    if not few.isEmpty():
        marks = marks.union(compared(chosen_runs(filed, few, length).join(anchors, "anchor", "left_semi"), length))
    if not many.isEmpty():
        longer = gram + (length - gram + 1) // 2
        again = chosen_runs(filed, hot, length).join(many, "anchor", "left_semi").dropDuplicates(["own"]).select(F.col("own").alias("row"), "text")
        marks = marks.union(repeated_runs(file_runs(again, length, longer), length, longer))
    out = out.union(mixed.join(kinds.where("n > 1"), ["anchor", "own"], "left_semi").select("row", "first", "last"))
    once = kinds.where("n = 1").join(marks, "own")
    return out.union(once.select("row", F.col("first") + F.col("a"), F.col("first") + F.col("b")))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``, the text without its repeated bytes.

    A byte goes if a string of ``length`` bytes covers it that also starts anywhere
    else in the input, in the same text or another. Every occurrence goes, the first
    one included, and strings never cross texts. ``n_spans`` counts maximal runs of
    removed bytes. What is left is binary, as a cut may fall inside a character. A
    null text counts as empty. Every row gives one row; rows that repeat remove each other.
    Columns of ``docs`` named like a result are replaced.
    """
    ship_code()
    others = [c for c in docs.columns if c.lower() not in {"text", *RESULTS}]
    gram = min(GRAM, max(1, length // 2))
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    row = F.monotonically_increasing_id().alias("row")
    filed = file_runs(docs.select(F.struct(F.lit(0).alias("_none"), *others).alias("doc"), row, text), length, gram)
    found = repeated_runs(filed, length, gram).groupBy("row").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    rows = filed.select("doc", "row", "text").join(found, "row", "left").select("doc", "text", "first", "last")
    results = dict(zip(RESULTS, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, first, last in zip(*(batch.column(c) for c in ("text", "first", "last")), strict=True):
                raw = text.as_py()
                if not first.is_valid:  # nothing in it repeats
                    out.append((len(raw), 0, 0, raw))
                    continue
                data = np.frombuffer(raw, np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                np.add.at(edge, first.values.to_numpy(), 1)
                np.add.at(edge, last.values.to_numpy() + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                out.append((len(data), int(gone.sum()), len(_runs(gone)) // 2, data[~gone].tobytes()))
            columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), results.values(), strict=True)] if out else [pa.array([], t) for t in results.values()]
            yield pa.record_batch([batch.column("doc"), *columns], ["doc", *results])

    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary"
    return rows.mapInArrow(cut, schema).select(*(F.col("doc")[c].alias(c) for c in others), *RESULTS)
