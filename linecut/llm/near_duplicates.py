"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

One hash of every five-word shingle fills all bins of a document's signature: the
upper part of the hash names the bin, the least hash in a bin is its value, and
an empty bin borrows from another one by a fixed probe order (optimal
densification). Runs of bins form bands. Documents that share a band are joined
by star-shaped edges to one member, so a band with n documents gives at most n - 1 edges.

An edge stays only if the two signatures agree in about as many bins as similar
documents do. A document that differs from the centre of its star is held against
the others of the band instead, as its partner may be among them. So groups hold
documents that are alike, not chains of those that share a passage. Each group is
then compared in full, in blocks of bounded size, and the confirmed links make the
components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecut.llm.components import connected_components, saved
from linecut.llm.textbytes import LOWER, SpanHasher, chunks, mix, window_hashes, word_spans
from linecut.session import ship_code

#: Most bins of a signature, and how likely a pair that is just similar enough may share no band.
MOST_BINS, MISSED = 320, 2e-7
#: Shingles in one block of a group that is compared in full; two blocks meet in a task.
BLOCK = 1_000_000
#: Signatures in one block of a band; smaller bands are dealt to tasks in lots of about ``LOT`` signatures.
BAND_BLOCK, LOT = 20_000, 5_000

_SKETCH = "doc_id bigint, set_id bigint, n_shingles bigint, bands array<bigint>, bins binary"
#: Each block of a group with each other one and with itself.
_MEETINGS = "transform(sequence(0L, blocks - 1), o -> struct(least(block, o) AS low, greatest(block, o) AS high))"


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and bins in each, so that a pair of ``percent`` similarity shares no band with a probability of at most ``MISSED``.

    40 bands of 7 bins for 85%, 51 of 6 for 80%: the longest bands that ``MOST_BINS`` allows, as
    long bands bring fewer documents together in vain.
    """
    rows = 17
    bands = MOST_BINS
    while rows > 1 and bands * rows > MOST_BINS:
        rows -= 1
        bands = math.ceil(math.log(MISSED) / math.log(1 - (min(percent, 99) / 100) ** rows))
    return bands, rows


def least_agreement(percent: int, bins: int) -> int:
    """Bins in which two signatures agree at least if the sets are ``percent`` similar: eight standard deviations below the mean."""
    share = min(percent, 99) / 100
    return math.floor(bins * share - 8 * math.sqrt(bins * share * (1 - share)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every document, ascending, and where each document's begin (one more entry).

    Words are compared with A-Z lower-cased. A document with fewer than ``width``
    words has its whole sequence as one shingle; one without words has none.
    """
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    words = SpanHasher(data)(starts, ends)
    hashes, at = window_hashes(words, first, width)
    rows = np.searchsorted(first, at, "right") - 1
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        has = counts[short] > k
        whole[has] = mix(whole[has] + words[first[short[has]] + k] + np.uint64(k + 1))
    rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[new], hashes[new]
    return hashes, np.searchsorted(rows, np.arange(len(counts) + 1))


def set_ids(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One 64-bit number for every set, the same for equal sets."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=total[1:])
    return mix(total[cuts[1:]] - total[cuts[:-1]] + np.diff(cuts).astype(np.uint64)).view(np.int64)


def signatures(hashes: np.ndarray, cuts: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values for every non-empty set."""
    sets = len(cuts) - 1
    rows = np.repeat(np.arange(sets), np.diff(cuts))
    none = np.uint64(2**64 - 1)
    table = np.full(sets * bins, none)
    np.minimum.at(table, rows * bins + (hashes % np.uint64(bins)).astype(np.int64), hashes)
    table = table.reshape(sets, bins)
    out = table.copy()
    row, column = np.nonzero(table == none)
    keep = cuts[row + 1] > cuts[row]
    row, column, probe = row[keep], column[keep], 0
    while len(row):
        probe += 1
        other = (mix((column * 1_000_003 + probe).astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        value = table[row, other]
        found = value != none
        out[row[found], column[found]] = mix(value[found] + np.uint64(probe))
        row, column = row[~found], column[~found]
    return out


def _sketch(batches: Iterator[pa.RecordBatch], width: int, least: int, shape: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    n_bands, rows = shape
    for batch in batches:
        for part, data, offsets in chunks(batch):
            hashes, cuts = shingle_sets(data, offsets, width)
            sizes = np.diff(cuts)
            set_id = set_ids(hashes, cuts)
            some = sizes >= least
            chosen = np.repeat(some, sizes)
            table = signatures(hashes[chosen], np.concatenate([[0], np.cumsum(sizes[some])]), n_bands * rows)
            bands = np.zeros((len(table), n_bands), np.uint64)
            for k in range(rows):
                bands = mix(bands + table[:, k::rows] + np.arange(1, n_bands + 1, dtype=np.uint64))
            ends = np.concatenate([[0], np.cumsum(some * n_bands)]).astype(np.int32)
            bins = np.full(len(sizes), None, object)
            bins[some] = [row.tobytes() for row in (mix(table) & np.uint64(255)).astype(np.uint8)]
            yield pa.record_batch(
                [
                    part.column("doc_id"),
                    pa.array(set_id),
                    pa.array(sizes.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
                    pa.array(bins, pa.binary()),
                ],
                ["doc_id", "set_id", "n_shingles", "bands", "bins"],
            )


def likely_links(bands: np.ndarray, bins: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows of a band which pairs that agree in ``least`` bins connect.

    ``bands`` is ascending and names the band of each row of ``bins``. The first row of a band is
    the centre of its star. Rows that differ from it are compared with the whole band.
    """
    begins = np.flatnonzero(np.r_[True, bands[1:] != bands[:-1]])
    sizes = np.diff(np.r_[begins, len(bands)])
    centre = np.repeat(begins, sizes)
    near = (bins == bins[centre]).sum(1) >= least
    starred = np.flatnonzero(near & (centre != np.arange(len(bands))))
    a, b = [centre[starred]], [starred]
    apart = np.add.reduceat(~near, begins)
    for begin, size in zip(begins[(apart > 0) & (sizes > 2)], sizes[(apart > 0) & (sizes > 2)], strict=True):
        band = bins[begin : begin + size]
        group = np.where(near[begin : begin + size], 0, np.arange(size))
        for x in np.flatnonzero(group):
            partners = np.flatnonzero((band == band[x]).sum(1) >= least)
            met, one = np.unique(group[partners], return_index=True)
            one = partners[one[met != group[x]]]
            a.append(np.full(len(one), begin + x))
            b.append(begin + one)
            group[np.isin(group, met)] = met[0]
    return np.concatenate(a), np.concatenate(b)


def confirmed_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect: a spanning forest of the graph of pairs with at least ``percent`` similarity.

    Starting anywhere, a set is compared with all that are not yet reached, by
    counting shared elements over an index from element to sets.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(n), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    by_code = np.argsort(code, kind="stable")
    listed = owner[by_code]
    first = np.concatenate([[0], np.cumsum(np.bincount(code))])
    waiting, links = np.ones(n, bool), []
    for seed in range(n):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached and waiting.any():
            x = reached.pop()
            own = code[ends[x] : ends[x + 1]]
            lengths = first[own + 1] - first[own]
            at = np.repeat(first[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
            shared = np.bincount(listed[at], minlength=n)
            similar = waiting & (100 * shared >= percent * (sizes + sizes[x] - shared))
            for y in np.flatnonzero(similar).tolist():
                links.append((x, y))
                reached.append(y)
            waiting &= ~similar
    return links


def _likely_pairs(sketch: DataFrame, least: int) -> DataFrame:
    """Edges ``a``, ``b`` between sets that share a band and agree in ``least`` bins, as few as connect the same sets.

    Similar documents share many bands, most of them with the same others; each such set of members is looked at once.
    """
    banded = sketch.select("set_id", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("first"), F.bit_xor(F.xxhash64("set_id")).alias("all"))
    chosen = shared.where("n > 1").groupBy("n", "first", "all").agg(F.min("band").alias("band")).select("band", "n")
    members = saved(banded.join(chosen, "band"))
    lots = F.lit(members.count() // LOT + 1)

    blocks = members.withColumn("blocks", F.ceil(F.col("n") / F.lit(BAND_BLOCK))).withColumn("block", F.expr("pmod(xxhash64(set_id, 11), blocks)"))
    met = blocks.select("set_id", "band", "blocks", F.explode(F.expr(_MEETINGS)).alias("meet"))
    place = F.xxhash64("band", "meet.low", "meet.high")
    met = met.select("set_id", place.alias("place"), F.when(F.col("blocks") > 1, place).otherwise(F.pmod(place, lots)).alias("lot"))
    bins = sketch.select("set_id", "bins").join(members.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(F.first("bins").alias("bins"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("set_id", "ascending")])
        ids = table.column("set_id").to_numpy()
        signs = np.frombuffer(b"".join(table.column("bins").to_pylist()), np.uint8).reshape(len(ids), -1)
        a, b = likely_links(table.column("place").to_numpy(), signs, least)
        return pa.table({"a": ids[a], "b": ids[b]})

    return met.join(bins, "set_id").select("lot", "place", "set_id", "bins").groupBy("lot").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.
    Documents are linked if their sets of ``width``-word shingles overlap by at
    least ``percent`` of their union. ``component_id`` is the least ``doc_id``
    that links reach, and the document that carries it is ``kept``. A null or
    empty text has no shingles and no links. Rows with a null ``doc_id`` take
    part, but only name a component (null) if no other document is in it.

    Equal sets count as one throughout, so thousands of exact copies cost one
    comparison. A pair at exactly ``percent`` is missed with a probability below 1 in
    a million (:func:`band_shape`), and a chain of links needs only one path.
    """
    ship_code()
    # Two different sets of at most `least` elements each overlap by least / (least + 1) at best.
    least = max(1, -(-percent // (100 - percent)) if percent < 100 else 2**31)
    shape = band_shape(percent)
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketch = saved(rows.mapInArrow(lambda it: _sketch(it, width, least, shape), _SKETCH))
    classes = sketch.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))

    groups = connected_components(_likely_pairs(sketch, least_agreement(percent, shape[0] * shape[1])))

    members = classes.join(groups, F.col("set_id") == F.col("node")).select("set_id", "doc_id", "size", "component")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / F.lit(BLOCK)).alias("blocks"))
    members = saved(
        members.join(blocks, "component").select(
            F.col("doc_id").alias("member"), "set_id", "component", "blocks", F.expr("pmod(xxhash64(set_id, 7), blocks)").alias("block")
        )
    )
    texts = rows.join(members, F.col("doc_id").eqNullSafe(F.col("member"))).drop("doc_id", "member")
    sets = texts.mapInArrow(lambda it: _full_sets(it, width), "set_id bigint, component bigint, blocks bigint, block bigint, shingles binary")
    pairs = sets.select(
        "set_id",
        "component",
        "shingles",
        F.explode(F.expr(_MEETINGS)).alias("meet"),
    ).select("*", "meet.low", "meet.high")

    def compare(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("set_id").to_numpy(), return_index=True)
        shingles = table.column("shingles").to_pylist()
        found = confirmed_links([np.frombuffer(shingles[i], np.uint64) for i in first], percent)
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})

    links = pairs.select("component", "low", "high", "set_id", "shingles").groupBy("component", "low", "high").applyInArrow(compare, "a bigint, b bigint")
    linked = connected_components(links)

    reach = classes.join(linked, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("label")
    )
    names = reach.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = reach.join(names, "label").select("set_id", "component_id")
    out = sketch.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(named, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, all columns unchanged: the one with the least ``doc_id``.

    Rows that repeat a ``doc_id`` stay or go together, and rows without one stay.
    """
    copies = near_duplicates(docs, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the texts; a text that isn't the one its ``set_id`` was made from (a repeated ``doc_id``) is left out."""
    for batch in batches:
        for part, data, offsets in chunks(batch):
            hashes, cuts = shingle_sets(data, offsets, width)
            same = np.flatnonzero(set_ids(hashes, cuts) == part.column("set_id").to_numpy())
            sets = pa.array([hashes[cuts[i] : cuts[i + 1]].tobytes() for i in same], pa.binary())
            left = part.select(["set_id", "component", "blocks", "block"]).take(pa.array(same))
            yield pa.record_batch([*left.columns, sets], ["set_id", "component", "blocks", "block", "shingles"])
