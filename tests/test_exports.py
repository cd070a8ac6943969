"""Outputs written by the export jobs hold exactly the lines they should."""

from __future__ import annotations

from pyspark.sql import functions as F

from linecut.functions import clean_line, misfit_reason
from linecut.layout import STANDARD
from linecut.plans import exports
from linecut.sources.fixed_width import parse_lines


def test_each_line_lands_in_exactly_one_output(spark, odd_dir, tmp_path):
    out = str(tmp_path / "validated")
    report = exports.validate_and_quarantine(spark, odd_dir, out)
    good = exports.good_lines(spark, out)
    bad = exports.quarantined_lines(spark, out)
    feed = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    assert good.count() + bad.count() == feed.count()
    totals = report.agg(F.sum("good"), F.sum("quarantined")).first()
    assert (totals[0], totals[1]) == (good.count(), bad.count())
    keys = ["file_name", "received_at", "line_no"]
    layout = STANDARD
    judged = feed.select(*keys, "value", misfit_reason(clean_line("value"), layout).alias("reason"))
    want_bad = judged.filter(F.col("reason").isNotNull())
    assert sorted(map(tuple, bad.collect()), key=repr) == sorted(map(tuple, want_bad.collect()), key=repr)
    fitting = judged.filter(F.col("reason").isNull()).drop("reason")
    want_good = parse_lines(fitting, layout, keep=tuple(keys))
    cols = want_good.columns
    assert sorted(map(tuple, good.select(cols).collect()), key=repr) == sorted(map(tuple, want_good.collect()), key=repr)


def test_export_by_state_writes_one_folder_per_state(spark, sf_small, tmp_path):
    import os

    out = str(tmp_path / "by_state")
    report = {r.state: r.rows for r in exports.export_by_state(spark, sf_small, out).collect()}
    folders = [d for d in os.listdir(out) if d.startswith("state=")]
    assert len(folders) == len(report)
    assert sum(report.values()) == spark.read.parquet(f"{sf_small}/feed_lines.parquet").count()
