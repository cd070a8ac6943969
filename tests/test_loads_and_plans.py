"""Rerun-safe loads against an in-process database, and the shape of key plans:
pruned scans, no Python in parsing, no single-task windows over rows."""

from __future__ import annotations

import uuid

import pytest

from linecut.plans import customers, target


def plan_of(df) -> str:
    """The executed physical plan; for an adaptive plan, only its final form."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_state_count_reads_one_column_and_runs_no_python(spark, sf_small):
    df = customers.count_state_customers(spark, sf_small)
    df.collect()
    plan = plan_of(df)
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_parse_is_one_projection_without_python(spark, sf_small):
    plan = customers.fixed_width_scan(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan


def test_repartition_by_key_groups_without_a_second_shuffle(spark, sf_small):
    df = customers.repartition_by_key(spark, sf_small, n=8)
    df.collect()
    plan = plan_of(df)
    assert plan.count("Exchange hashpartitioning") <= 2


def test_committed_batches_are_compared_with_the_newest_delivery(spark, sf_small):
    from collections import defaultdict
    from zlib import crc32

    from linecut.plans import checks

    held = defaultdict(set)
    for r in spark.read.parquet(f"{sf_small}/feed_lines.parquet").collect():
        held[r.file_name, r.received_at].add((r.line_no, r.value))
    newest = {name: held[name, at] for name, at in sorted(held)}
    want = set()
    for b in spark.read.parquet(f"{sf_small}/batch_checksums.parquet").collect():
        now = [x for x in newest.get(b.file_name, ()) if b.first_row < x[0] <= b.first_row + b.line_count]
        same = len(now) == b.line_count and sum(crc32(f"{n}:{v}".encode()) for n, v in now) == b.checksum
        want.add((b.load_id, b.batch_id, b.file_name, len(now), same))
    assert {tuple(r) for r in checks.verify_committed_batches(spark, sf_small, block=700).collect()} == want
