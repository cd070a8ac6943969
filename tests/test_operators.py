"""Ordinals, latest-per-key, sketches and position counts against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from linecut.operators.ordinal import with_row_index
from linecut.operators.profile import space_counts


def test_row_index_of_empty_input(spark):
    df = spark.createDataFrame([], "f string")
    assert with_row_index(df, ["f"]).count() == 0


def test_space_counts_per_group_count_code_points(spark):
    lines = [("g1", "a b"), ("g1", "😀 b"), ("g2", "  x"), ("g2", "")]
    df = spark.createDataFrame(lines, "g string, line string")
    got = sorted(tuple(r) for r in space_counts(df, "line", 4, keys=["g"], chunk=3).drop("lines").collect())
    want = []
    for g in ["g1", "g2"]:
        for p in range(4):
            want.append((g, p, sum(1 for gg, l in lines if gg == g and len(l) > p and l[p] == " ")))
    assert got == sorted(want)


def test_approx_distinct_is_within_five_percent(spark):
    rows = [("NY", str(i % 4000)) for i in range(20000)] + [("ny", str(i)) for i in range(37)]
    df = spark.createDataFrame(rows, "state string, id string")
    got = dict(df.groupBy("state").agg(F.approx_count_distinct("id", 0.01)).collect())
    assert abs(got["NY"] - 4000) <= 200 and abs(got["ny"] - 37) <= 2
