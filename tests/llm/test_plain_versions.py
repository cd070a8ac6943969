"""Text operators against plain versions written from their definitions, on made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from linecut.llm.decontamination import find_leaks
from linecut.llm.line_quality import clean_lines
from linecut.llm.mixing import source_targets
from linecut.llm.near_duplicates import without_near_duplicates
from linecut.llm.queries import toxicity_scores
from linecut.llm.revisits import resolve_revisits
from linecut.llm.sharding import assign_shards
from linecut.sources.tables import read_table


def shared_out(sizes, most=3):
    """What limits cut off goes to the other sources by weight, until no source is above its limit."""
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    fixed = {}
    while True:
        waiting = [s for s in names if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        shares = {s: rest * weight[s] / sum(weight[w] for w in waiting) for s in waiting}
        above = {s: most * sizes[s] for s in waiting if shares[s] > most * sizes[s]}
        if not above:
            return fixed | shares
        fixed |= above


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100, None: 100},
        {"a": 5000, "b": 10, "c": 300, "d": 0, "Ａ": 7, "\U0001f600": 900, None: 40},
        {"only": 12},
        {"a": 0, None: 0},
    ],
)
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    assert {r.source: r.target for r in source_targets(table).collect()} == pytest.approx(shared_out(sizes))


def test_line_measures_equal_their_definitions(spark):
    rng = np.random.default_rng(11)
    parts = ["ab", "é", "x#", "<b>", "日本", "c.", "|", "a"]
    gaps = [" ", " ", "\n", "\n\n", "\t", "\r\n", " "]
    texts = ["".join(str(rng.choice(parts[: 2 + k % 7])) + str(rng.choice(gaps)) for _ in range(k)) for k in range(80)]
    found = {r.doc_id: r for r in clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        r = found[k]
        measures = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert measures == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def jumped(key, shards):
    """Jump consistent hashing as a plain loop."""
    own = xxhash.xxh64(key.encode(), seed=42).intdigest()
    at = to = step = 0
    while to < shards:
        at, step = to, step + 1
        draw = ((xxhash.xxh64(step.to_bytes(4, "little"), seed=own).intdigest() >> 33) + 1) / 2**31
        to = int((at + 1) / draw)
    return at


@pytest.mark.parametrize("shards", [1, 8, 50])
def test_shards_equal_a_plain_loop(spark, shards):
    rows = spark.createDataFrame([(k, "old") for k in range(-50, 450)], "doc_id bigint, shard string")
    placed = assign_shards(rows, shards)
    assert placed.columns == ["doc_id", "shard"]
    assert {r.doc_id: r["shard"] for r in placed.collect()} == {k: jumped(str(k), shards) for k in range(-50, 450)}


def test_leaks_equal_a_search_at_every_place(spark):
    rng = np.random.default_rng(5)
    items = {n: [f"w{w}" for w in rng.integers(0, 5000, n)] for n in (13, 14, 17, 24, 40)}
    docs = {}
    for k in range(150):
        item = items[[*items][k % 5]]
        lost = rng.random(len(item)) < rng.choice([0, 0.1, 0.2, 0.3])
        copy = [f"other{i}" if gone else w for i, (w, gone) in enumerate(zip(item, lost, strict=True))]
        cut = int(rng.integers(0, 8)) * (k % 3 == 0)  # some copies begin or end with the text
        before, after = ([f"w{w}" for w in rng.integers(0, 5000, rng.integers(0, 30))] for _ in range(2))
        docs[k] = copy[cut:] + after if k % 2 else before + copy[: len(copy) - cut]

    want = set()
    for d, words in docs.items():
        for n, item in items.items():
            places = []
            for shift in range(-n + 1, len(words)):
                low, high = max(shift, 0), min(shift + n, len(words))
                equal = [words[i] == item[i - shift] for i in range(low, high)]
                if any(100 * sum(equal[i : i + 13]) >= 80 * 13 for i in range(len(equal) - 12)):
                    places.append((sum(equal), -low, len(equal)))
            if places:
                n_equal, back, n_words = max(places)
                want.add((d, n, -back, n_words, n_equal))
    tables = [spark.createDataFrame([(k, " ".join(w)) for k, w in t.items()], f"{name} bigint, text string") for t, name in ((docs, "doc_id"), (items, "item_id"))]
    assert {tuple(r) for r in find_leaks(*tables).collect()} == want
    assert 50 < len(want) < 150


def test_revisits_equal_a_search_of_all_responses(spark):
    rng = np.random.default_rng(9)
    times = rng.permutation(400).tolist()
    rows = [
        (k, "revisit" if rng.random() < 0.5 else "response", f"http://a.org/{rng.integers(0, 12)}", t, {"etag": f'"{rng.integers(0, 2)}"'})
        for k, t in enumerate(times)
    ]
    table = spark.createDataFrame(rows, "record_id bigint, kind string, url string, captured bigint, headers map<string,string>")
    want = {}
    for k, kind, url, t, headers in rows:
        if kind == "revisit":
            earlier = max(((r[3], r[0], r[4]) for r in rows if r[1] == "response" and r[2] == url and r[3] < t), default=None, key=lambda r: r[0])
            if earlier is None:
                want[k] = (None, "missing")
            else:
                want[k] = (earlier[1], "resolved") if earlier[2] == headers else (None, "changed")
    found = resolve_revisits(table.selectExpr("record_id", "kind", "url", "timestamp_seconds(captured) AS captured", "headers"))
    assert {r.record_id: (r.response_id, r.outcome) for r in found.collect()} == want


def test_one_of_each_group_of_near_copies_stays(spark):
    words = [[f"t{t}w{k}" for k in range(100)] for t in range(3)]
    rows = [(7, words[0], "x"), (3, [*words[0][:50], "new", *words[0][51:]], "y"), (9, words[0][:60], "x"), (4, words[1], None), (None, words[2], "z"), (5, [], "x")]
    docs = spark.createDataFrame([(k, " ".join(w) if w else None, s) for k, w, s in rows], "doc_id bigint, text string, component string")
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {3, 9, 4, None, 5}


def test_toxicity_is_right_on_documents_held_out(spark, data_root):
    # The smaller tables hold out too few toxic documents to measure a share, as some labels mark texts without a toxic word.
    tables = f"{data_root}/sf0.1"
    labels = read_table(spark, tables, "labels").where("toxic IS NOT NULL").select("doc_id", "toxic")
    rows = toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    for toxic in (0, 1):
        own = [r.predicted == toxic for r in rows if r.toxic == toxic]
        assert len(own) > 50 and sum(own) >= 0.9 * len(own)
