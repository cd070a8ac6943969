"""Jobs whose answers are estimates or samples, checked against their bounds
with exact answers computed by DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from linecut import sqltext as q
from linecut.plans import customers, lines
from tests.oracle import duck_rows

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_length_quantiles_are_within_rank_bounds(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {r.q: r.length_est for r in lines.approx_line_length_quantiles(spark, base).collect()}
    _, rows = duck_rows(base, f"SELECT length({q.clean('value')}) FROM feed_lines")
    lengths = sorted(r[0] for r in rows)
    n = len(lengths)
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for quantile, est in got.items():
        target = math.ceil(quantile * n)
        lo = lengths.index(est) + 1
        hi = n - lengths[::-1].index(est)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {r.state: r.customers_est for r in customers.approx_distinct_customers_by_state(spark, base).collect()}
    _, rows = duck_rows(base, f"SELECT state, count(DISTINCT id) FROM {q.parsed()} GROUP BY state")
    exact = dict(rows)
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_cities_report_heavy_pairs_only(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {(r.state, r.city): r.lines_est for r in customers.approx_top_cities(spark, base).collect()}
    _, rows = duck_rows(base, f"SELECT state, city, count(*) FROM {q.parsed()} GROUP BY state, city")
    exact = {(s, c): n for s, c, n in rows}
    total = sum(exact.values())
    for pair, n in exact.items():
        if n >= 0.01 * total:
            assert pair in got
        if n < 0.005 * total:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.001 * total


def test_preview_and_partition_count(spark, sf_small):
    shown = customers.preview(spark, sf_small).collect()
    assert len(shown) == 5
    parsed = {tuple(r) for r in customers.fixed_width_scan(spark, sf_small).collect()}
    assert all(tuple(r) in parsed for r in shown)
    row = customers.partition_count(spark, sf_small).first()
    assert row.partitions >= 1 and row.rows == len(spark.read.parquet(f"{sf_small}/feed_lines.parquet").collect())
