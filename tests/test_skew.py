"""A delivery holding a third of all rows, and one line repeated thousands of
times: results stay exact and the hot rows are not gathered in one task."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


@pytest.fixture()
def skewed(spark):
    rng = random.Random(11)
    rows = []
    # One hot delivery with a third of the rows, part of them copies of one line.
    for i in range(4000):
        rows.append(("hot.txt", i % 2500 + 1, f"line {i % 2500}", T0))
    for i in range(2000):
        rows.append(("hot.txt", 7, "line 6", T0))
    for k in range(60):
        for i in range(rng.randint(50, 150)):
            rows.append((f"f{k}.txt", i + 1, f"v{k}-{i}", T0 + dt.timedelta(hours=k)))
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string, received_at timestamp")
    return rows, df.repartition(8)


def test_exact_copies_collapse_before_the_shuffle(spark, skewed):
    _, df = skewed
    counted = df.groupBy("file_name", "line_no", "value", "received_at").agg(F.count(F.lit(1)).alias("copies"))
    counted.collect()
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    top = counted.orderBy(F.col("copies").desc()).first()
    assert (top.file_name, top.line_no, top.value, top.copies) == ("hot.txt", 7, "line 6", 2002)
