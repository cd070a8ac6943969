"""Text operators against plain versions, on small made-up documents that include odd rows."""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecut.llm import (
    context_tree,
    decontamination,
    licenses,
    line_quality,
    mixing,
    near_duplicates,
    repeated_passages,
    revisits,
    sharding,
    toxicity,
)
from linecut.llm.components import connected_components
from linecut.llm.suffix_array import permuted_common_prefixes, suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, score string, target string, shard string"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeiourstlnéß"), rng.integers(2, 8))) + "." * int(k % 9 == 8) for k in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    near = base.split(" ")
    near[60] = "changed"
    passage = prose(2, 90)
    made = [None, "", " \n\t ", "one", "one", base, base, " ".join(near), passage + prose(3, 50), prose(4, 40) + passage, "la " * 400, prose(5, 3000)]
    return dict(enumerate(made + [prose(k, 30 + k) for k in range(20, 45)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Further columns have names that the operators use themselves.
    rows = [(k, t, [None, "b", "a"][k % 3], "x", "y", "z") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 160)}


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for k, t in texts.items():
        w = WORD.findall((t or "").translate(str.maketrans("ABC", "abc")))
        sets[k] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    least = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), least[k], least[k] == k) for k in sets}
    assert least[7] == 5 and least[4] == 3


def test_links_are_found_through_a_middle_document():
    middle = np.arange(1000, dtype=np.uint64)
    left, right = middle[80:], np.concatenate([middle[:-80], middle[-1:] + np.uint64(5)])
    assert len(near_duplicates.confirmed_links([left, right, middle], 90)) == 2


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(3)
    for _ in range(150):
        text = np.append(rng.integers(1, 5, rng.integers(1, 60)), 0).astype(np.uint8)
        raw = text.tobytes()
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = permuted_common_prefixes(text, order)
        for before, at in zip(order, order[1:]):
            n = 0
            while raw[at + n] > 1 and raw[at + n] == raw[before + n]:
                n += 1
            assert shared[at] == n


@pytest.mark.parametrize("many", [4096, 1])
def test_repeated_passages_equal_a_scan_of_all_strings(docs, texts, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "MANY", many)
    length = 100
    raw = {k: (t or "").encode() for k, t in texts.items()}
    times = Counter(b[i : i + length] for b in raw.values() for i in range(len(b) - length + 1))
    want = {}
    for k, b in raw.items():
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if times[b[i : i + length]] > 1:
                gone[i : i + length] = True
        want[k] = (len(b), int(gone.sum()), bytes(x for x, g in zip(b, gone) if not g))
    found = repeated_passages.remove_repeats(docs.select("doc_id", "text"), length)
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept_bytes)) for r in found.collect()} == want


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {k: len(WORD.findall(t or "")) for k, t in texts.items()}
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2 + 1e-6
        assert all(r.taken <= 3 * r["size"] for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    copies = Counter(r.doc_id for r in mixing.mixed(docs).collect())
    assert copies == Counter({r.doc_id: r.times for r in rows if r.times})


def test_shards_are_stable_and_gapless(docs):
    rows = sharding.shard_manifest(docs, 4).collect()
    assert all(r.grown_shard in (r["shard"], 4) for r in rows)
    for s in range(4):
        own = sorted(r.slot for r in rows if r["shard"] == s)
        assert own == list(range(len(own)))
    assert {r.doc_id: r.text_crc32 for r in rows}[3] == zlib.crc32(b"one")


def test_leaks_survive_replaced_words(spark, docs):
    item = prose(77, 24)
    words = item.split(" ")
    words[5] = words[16] = "other"
    leaked = docs.select("doc_id", "text").union(spark.createDataFrame([(900, f"{prose(78, 9)} {' '.join(words)} end"), (901, " ".join(words[:7]))], "doc_id bigint, text string"))
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short")], "item_id bigint, text string")
    assert [tuple(r) for r in decontamination.find_leaks(leaked, items).collect()] == [(900, 1, 9, 24, 22)]
    assert decontamination.without_leaks(leaked, items).count() == leaked.count() - 1


def weighted_codes(counts, depth):
    """log10 of each key's probability by the definition: every binary decision has a tree of contexts."""
    seen = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for key, n in counts.items():
        byte, before = key & 255, tuple(key >> (8 * k) & 255 for k in range(1, depth + 1))
        for bit in range(8):
            for k in range(depth + 1):
                seen[bit, byte >> (8 - bit), before[:k]][byte >> (7 - bit) & 1] += n
                if k:
                    children[bit, byte >> (8 - bit), before[: k - 1]].add(before[:k])

    def kt(z, o):
        return math.lgamma(z + 0.5) + math.lgamma(o + 0.5) - math.lgamma(z + o + 1) - math.log(math.pi)

    @functools.cache
    def node(bit, prefix, context):
        """Code of all that was seen, weight of this depth, its estimate and that of the branches left out."""
        z, o = seen[bit, prefix, context]
        own = (o + 0.5) / (z + o + 1)
        if len(context) == depth:
            return kt(z, o), 1.0, own, own
        kept = [c for c in children[bit, prefix, context] if sum(seen[bit, prefix, c]) >= 2]
        left = [x - sum(seen[bit, prefix, c][b] for c in kept) for b, x in enumerate((z, o))]
        other = sum(node(bit, prefix, c)[0] for c in kept) + kt(*left)
        total = np.logaddexp(kt(z, o), other) - math.log(2)
        return total, math.exp(kt(z, o) - math.log(2) - total), own, (left[1] + own) / (sum(left) + 1)

    out = {}
    for key in counts:
        byte, before, code = key & 255, tuple(key >> (8 * k) & 255 for k in range(1, depth + 1)), 0
        for bit in range(8):
            one, sure, left = 0.5, 0.0, 1.0
            for k in range(depth + 1):
                if sum(seen[bit, byte >> (8 - bit), before[:k]]) < 2:
                    break
                _, stop, own, rest = node(bit, byte >> (8 - bit), before[:k])
                sure, left = sure + left * stop * own, left * (1 - stop)
                one = sure + left * rest
            code += math.log10(one if byte >> (7 - bit) & 1 else 1 - one)
        out[key] = code
    return out


@pytest.mark.parametrize("depth", [2, 5])
def test_byte_codes_follow_the_definition_and_are_distributions(spark, depth):
    data = np.frombuffer((prose(6, 60) + " " + prose(6, 25)).encode(), np.uint8)
    counts = Counter(context_tree.byte_keys(data, np.array([0, len(data)]), depth).tolist())
    contexts = [*{k >> 8 for k in counts}][:6] + [0x0102030405 & ((1 << 8 * depth) - 1)]
    for context in contexts:
        for byte in range(256):
            counts[context << 8 | byte] += 0
    table = spark.createDataFrame([(k, n, 1) for k, n in counts.items()], "key bigint, n bigint, used bigint")
    got = {r.key: r.code for r in context_tree.code_bytes(table, depth, 5).collect()}
    assert got == pytest.approx(weighted_codes(counts, depth))
    for context in contexts:
        assert sum(10 ** got[context << 8 | byte] for byte in range(256)) == pytest.approx(1)


def test_what_a_large_corpus_holds_a_few_times_is_learned(spark):
    rows = [(k, "the same common words again and again " * 800) for k in range(30)] + [(k, prose(k % 20, 40)) for k in range(40, 100)]
    training = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert all(r.bits_per_byte < 1.5 for r in context_tree.score_texts(training.where("doc_id >= 80"), training).collect())


@pytest.mark.parametrize("most", [500, 0])
def test_joined_and_looked_up_sequences_give_the_same_scores(docs, monkeypatch, most):
    few = docs.select("doc_id", "text")
    want = {r.doc_id: r.score for r in context_tree.score_texts(few, few).collect()}
    monkeypatch.setattr(context_tree, "FREQUENT_BYTES", most)
    assert {r.doc_id: r.score for r in context_tree.score_texts(few, few).collect()} == pytest.approx(want)


def test_context_tree_scores_and_the_word_model_is_exact(docs, texts):
    training = docs.where("doc_id % 4 > 0")
    tokens = {k: [*WORD.findall(t or ""), 0] for k, t in texts.items()}
    count = Counter(w for k, ws in tokens.items() if k % 4 for w in ws)
    total, distinct = sum(count.values()), len(count)
    for r in context_tree.score_texts(docs.select("doc_id", "text"), training, 3).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own))
        assert r.score < 0


def test_toxic_words_are_found_in_disguise(spark):
    # Made-up insults ("grobnik", "zlurp") in made-up prose; disguised spellings included.
    rows = [(k, prose(k, 60) + (" you grobnik and zlurp" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(table.drop("toxic"), table.drop("text"))
    new = [(1, "a GR0BN1K, а zІurр"), (2, prose(999, 60)), (3, None), (4, "")]
    scores = {r.doc_id: r.score for r in toxicity.score_texts(spark.createDataFrame(new, "doc_id bigint, text string"), model).collect()}
    assert scores[1] > 0.5 > max(scores[2], scores[3], scores[4])
    harmless = toxicity.Matcher(toxicity.ToxicityModel({"trash": 5.0}))
    assert harmless("put it in the trash can")[1] == 0 and harmless("what trash")[1] == 1


def test_line_rules(spark):
    good = "\n".join(prose(k, 18) for k in range(5))
    junk = "Home | News | About | Contact\nHome | News | Sport | Contact\nAll rights reserved.\n" * 2 + "This line is fine."
    rows = {r.doc_id: r for r in line_quality.clean_lines(spark.createDataFrame([(1, good), (2, junk), (3, None)], "doc_id bigint, text string")).collect()}
    assert rows[1].kept and rows[1].clean_text == good
    assert not rows[2].kept and rows[2].clean_text == "This line is fine." and rows[2].n_dup_lines == 3
    assert rows[3].base_failed and rows[3].n_words == 0


def test_licences_by_sentence_order(spark):
    whole = ". ".join(licenses.SENTENCES[n] for n in ("mit-grant", "mit-notice", "mit-warranty")) + "."
    rows = [(1, whole), (2, "Some text without a stop\nReleased under the MIT License."), (3, "A licence to err."), (4, None)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license, r.n_sentences) for r in found) == [(1, "MIT", 3), (2, "MIT", 1)]


NOTICES = {
    "Apache-2.0": """
   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
""",
    "GPL-3.0-or-later": """
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "BSD-2-Clause": """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
""",
}
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"] + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_licences_are_found_in_their_published_notices():
    for licence, notice in NOTICES.items():
        longest = max(len(names) for name, names in licenses.RULES if name == licence)
        for text in (notice, notice.replace("\n", "\n# "), notice.replace("\n", "\r\n")):
            assert [(name, n) for name, _, n in licenses.match_rules(licenses.sentence_ids(text))] == [(licence, longest)]


def test_every_licence_rule_can_match():
    for licence, names in licenses.RULES:
        for end in (".", " https://example.org/terms."):
            text = ". ".join(licenses.SENTENCES[n] for n in names) + end
            assert re.search(licenses.HINT, text)
            assert [(name, n) for name, _, n in licenses.match_rules(licenses.sentence_ids(text))] == [(licence, len(names))]


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "response", "http://www.a.org/x?b=2&a=1", 10, {"etag": '"u"', "content-length": "9", "date": "d1"}),
        (2, "response", "https://a.org/x?a=1&b=2#top", 20, {"etag": '"v"', "content-length": "8", "date": "d2"}),
        (3, "revisit", "http://a.org/x?a=1&b=2", 30, {"etag": 'W/"v"', "content-length": "0", "date": "d3"}),
        (4, "revisit", "http://a.org/x?a=1&b=2", 15, {"etag": '"v"'}),
        (5, "revisit", "http://a.org/x?a=1&b=2", 10, {}),
        (6, "revisit", None, None, None),
    ]
    table = spark.createDataFrame(rows, "record_id bigint, kind string, url string, t bigint, headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(table.withColumn("captured", F.timestamp_seconds("t"))).collect()}
    assert {k: (r.response_id, r.outcome) for k, r in got.items()} == {3: (2, "resolved"), 4: (None, "changed"), 5: (None, "missing"), 6: (None, "missing")}
    assert got[3].headers == {"etag": 'W/"v"', "content-length": "8", "date": "d3"}


def test_empty_tables_give_empty_results(spark, empty):
    few = empty.select("doc_id", "text")
    results = [
        near_duplicates.near_duplicates(empty),
        repeated_passages.remove_repeats(few),
        mixing.mix_sources(empty),
        mixing.mixed(empty),
        sharding.shard_manifest(empty),
        decontamination.find_leaks(empty, few.withColumnRenamed("doc_id", "item_id")),
        line_quality.clean_lines(empty),
        licenses.find_licenses(empty),
        context_tree.score_texts(few, few),
        toxicity.score_texts(empty, toxicity.learn_toxicity(few, few.selectExpr("doc_id", "1 AS toxic"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
