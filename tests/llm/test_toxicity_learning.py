"""What the toxicity model learns from few, contradicting or meaningless labels."""

from __future__ import annotations

import numpy as np
import pytest

from linecut.llm.toxicity import learn_toxicity, score_texts, without_toxic

WORDS = "river stone garden window letter summer market bridge forest candle harbor meadow winter silver paper music".split()


def harmless(n):
    rng = np.random.default_rng(8)
    return [(k, " ".join(rng.choice(WORDS, 30)) + f" {k}") for k in range(n)]


@pytest.mark.parametrize("toxic", [0, 1, 2, 3, 6])
def test_harmless_texts_stay_whatever_their_labels(spark, toxic):
    docs = spark.createDataFrame(harmless(60), "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k < toxic)) for k in range(60)], "doc_id bigint, toxic int")
    model = learn_toxicity(docs, labels)
    assert without_toxic(docs, model).count() == 60
    assert score_texts(docs, model).where("score >= 0.5").count() == 0


def test_equal_texts_with_two_labels_count_as_toxic_in_any_partitioning(spark):
    # Made-up insults, one of them of three letters.
    rows = [(k, f"{text} {'you zog' if k % 4 == 0 else ''}{' blatherskite' if k % 8 == 0 else ''}") for k, text in harmless(80)]
    rows += [(k + 100, text) for k, text in rows]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0 and k < 100)) for k, _ in rows], "doc_id bigint, toxic int")
    models = [learn_toxicity(docs.repartition(n), labels.repartition(n)) for n in (1, 7)]
    assert models[0] == models[1]
    assert "zog " in models[0].weights
    kept = {r.doc_id for r in without_toxic(docs, models[0]).collect()}
    assert kept == {k for k, _ in rows if k % 100 % 4}
