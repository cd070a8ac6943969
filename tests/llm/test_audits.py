"""Filter audit, shared lines and source divergence against plain versions, on made-up rows and on the odd tables."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from linecut.llm import filter_audit, line_dedup, source_divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Further columns have names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_lines string, own string, value string"


def made_up():
    rng = np.random.default_rng(4)
    words = ["Übung", "den", "Haus", "tree", "Tree", "RIVER", "cat5", "naïve", "on-line", "a", "b"] + [f"w{k}" for k in range(90)]
    footer = "All rights reserved by the Society"
    texts = [None, "", "\n", " \t\n", "a " * 300, footer, f"{footer.upper()} \n{footer}\r\nshort", f"x\n\t{footer}\n\nÉcole normale supérieure de Lyon", "École normale supérieure de Lyon\n" * 3, "école normale supérieure de Lyon", "École Normale supérieure de Lyon", "x" * 50_000]
    for k in range(60):
        picked = rng.choice(words, rng.integers(1, 400))
        texts.append(" ".join(picked) + (f"\n{footer}" if k % 4 == 0 else "") + ("#" if k % 7 == 0 else ""))
    texts += texts[12:30]
    return [(k, t, [None, "de", "en"][k % 3], [None, "", "s1", "s2", "s3"][k % 5], "x", "y", "z") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 80, 3)] + [(6, None, None), (9, 1, 1)]
    return spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return [spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")) for name in ("documents", "labels")]


def plain_audit(docs, labels):
    good = {r.doc_id for r in labels if r.quality == 1}
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    least, parts = {}, defaultdict(list)
    for d in docs:
        text = d.text or ""
        least[text] = min(d.doc_id, least.get(text, d.doc_id))
    for d in docs:
        text = d.text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": least[text] < d.doc_id,
        }
        parts[d.source or ""].append((d.doc_id, {f for f in fails if fails[f]}))
    want = {}
    for part, rows in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [d for d, fails in left if name in fails]
                left = [(d, fails) for d, fails in left if name not in fails]
                shapley[name] += len(gone)
                redundant = sum(name in fails for _, fails in rows) - len(gone)
                unique = sum(fails == {name} for _, fails in rows)
                want[part, "".join(order), step] = [len(left), len(gone), redundant, unique, len(good & set(gone)), len(toxic & set(gone)), name]
        for key, row in want.items():
            if key[0] == part:
                row.append(shapley[row[-1]])
    return want


def audited(docs, labels):
    rows = filter_audit.audit_filters(docs, labels).collect()
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.filter, r.shapley] for r in rows}
    assert len(got) == len(rows)
    return got


def test_filter_audit_equals_applying_the_filters_in_each_order(docs, labels, odd):
    for d, marks in ((docs, labels), odd):
        assert audited(d, marks) == plain_audit(d.collect(), marks.collect())


def test_filter_audit_of_repeated_rows(spark, docs, labels):
    twice = audited(docs.union(docs), labels)
    once = audited(docs, labels)
    assert {k: [2 * x if isinstance(x, int) else x for x in v] for k, v in once.items()} == twice


def plain_lines(docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOW)
    holders = defaultdict(set)
    for d in docs:
        for line in (d.text or "").split("\n"):
            holders[key(line)].add(d.doc_id)
    want = {}
    for d in docs:
        lines = (d.text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or d.doc_id == max(holders[key(x)])]
        want[d.doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return want


@pytest.mark.parametrize("frequent", [line_dedup.FREQUENT, 1])
def test_shared_lines_equal_a_plain_scan(docs, odd, monkeypatch, frequent):
    monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
    for d in (docs, odd[0]):
        found = line_dedup.drop_common_lines(d)
        got = {r.doc_id: (r.n_lines, r.n_dropped, r.clean_text) for r in found.collect()}
        want = plain_lines(d.collect())
        assert got == want and sum(n for _, n, _ in want.values()) > 0
    assert {"own", "value", "lang"} <= set(line_dedup.drop_common_lines(docs).columns)


def test_shared_lines_with_repeated_and_missing_ids(spark):
    line = "a line of over twenty characters"
    rows = [(1, line), (1, line), (1, f"{line}\nx"), (None, line), (2, line), (2, line), (None, "y" * 30), (None, "y" * 30), (None, "y" * 30)]
    got = line_dedup.drop_common_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.clean_text) for r in got) == sorted(
        [(1, ""), (1, ""), (1, "x"), (0, ""), (2, line), (2, line)] + [(0, "y" * 30)] * 3
    )


def plain_divergence(docs, least_docs, top):
    seen, groups = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for d in docs:
        terms = [t.translate(LOW) for t in TERM.findall(d.text or "")]
        seen[d.lang or ""].update(set(terms))
        groups[d.lang or ""][d.source or ""].update(terms)
    want = set()

    def ranked(lang, source, part, values, most=None):
        order = sorted(values.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:most]
        want.update((lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, 1))

    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= least_docs]

        def share(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // total for t in kept}

        q, shares = share(sum(sources.values(), Counter())), {s: share(c) for s, c in sources.items()}
        for source, p in shares.items():
            ranked(lang, source, "pair", {o: sum(abs(p[t] - r[t]) for t in kept) for o, r in shares.items() if o != source})
            ranked(lang, source, "term", {t: p[t] - q[t] for t in kept if sources[source][t] and p[t] > q[t]}, top)
    return want


@pytest.mark.parametrize("leaves", [source_divergence.BLOCK_LEAVES, 1])
def test_source_divergence_equals_sums_over_all_terms(docs, odd, monkeypatch, leaves):
    monkeypatch.setattr(source_divergence, "BLOCK_LEAVES", leaves)
    for d, least in ((docs, 3), (docs, 10_000), (odd[0], 30)):
        rows = [tuple(r) for r in source_divergence.source_divergence(d, least).collect()]
        assert len(set(rows)) == len(rows)
        assert set(rows) == plain_divergence(d.collect(), least, 50)


def test_scaled_share_is_exact_for_large_counts():
    rng = np.random.default_rng(5)
    total = rng.integers(1, 9 * 10**15, 500)
    count = (total * rng.random(500)).astype(np.int64)
    assert source_divergence.scaled_share(count, total).tolist() == [1 + 10**9 * c // t for c, t in zip(count.tolist(), total.tolist())]


def test_empty_tables(spark, labels):
    none = spark.createDataFrame([], SCHEMA)
    assert not filter_audit.audit_filters(none, labels.limit(0)).collect()
    assert not line_dedup.drop_common_lines(none).collect()
    assert not source_divergence.source_divergence(none).collect()
