"""The whole pipeline on a small made-up corpus: what must go, goes, and clean documents stay."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return [f"{a}{b}" for a, b in zip(rng.choice(["ba", "so", "mi", "te", "nu"], n), rng.integers(0, 3000, n), strict=True)]


def test_clean_documents_come_through_and_others_go(spark, tmp_path):
    item = prose(900, 24)
    copied = prose(1, 100)
    # The insults are made up for the test.
    texts = {k: [*prose(k, 60), *(["you", "grobnik", "and", "zlurp"] if k % 4 == 0 else [])] for k in range(100, 200)}
    texts |= {1: copied, 2: [*copied[:50], "changed", *copied[51:]], 3: copied}
    texts |= {4: [*prose(4, 30), *item, *prose(5, 30)], 5: [*item[:7], "changed", *item[8:]], 6: [*prose(6, 50), "GR0BNIK", "zlurp"]}
    rows = [(k, " ".join(words), "web", "kept as it is") for k, words in texts.items()]
    rows += [(7, None, "web", None), (8, "", "web", None), (None, " ".join(prose(7, 50)), "web", None)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string"),
        "labels": spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(100, 200)], "doc_id bigint, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*tables["documents"].columns, "shard"]
    found = result.collect()
    clean = {1, 7, 8, None} | {k for k in range(100, 200) if k % 4}
    assert sorted(map(str, (r.doc_id for r in found))) == sorted(map(str, clean))
    given = {r[0]: r for r in rows}
    assert all(tuple(r)[:4] == given[r.doc_id] and 0 <= r["shard"] < 8 for r in found)
