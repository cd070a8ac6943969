"""Loads that are stopped midway, started again, run twice at once or over changed input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linecut.layout import STANDARD
from linecut.plans.customers import CUSTOMER_FIELDS
from linecut.plans.text_files import load_text_files
from linecut.sinks.bulk import SqliteLoader
from linecut.sources.fixed_width import parse_lines


class Stops(SqliteLoader):
    """Fails on the batches whose name holds ``at``."""

    at = '"1"]'

    def load_frame(self, rows, batch):
        if self.at in batch:
            raise RuntimeError("stopped on purpose")
        return super().load_frame(rows, batch)


def loader(path, kind=SqliteLoader):
    made = kind(str(path / "target.db"), "customer_data", CUSTOMER_FIELDS)
    made.create_table()
    return made


def parsed(spark, values):
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    return sorted(map(tuple, parse_lines(lines, STANDARD, fill=False).collect()))


def test_text_load_stopped_and_started_again_leaves_every_line_once(spark, sf_small, tmp_path):
    values = [r.value for r in spark.read.parquet(f"{sf_small}/feed_lines.parquet").select("value").collect()]
    values = [v.replace("\n", " ") for v in values] + ["", "", "a\rb"]
    folder = tmp_path / "landing"
    folder.mkdir()
    cuts = [0, 5, 700, len(values)]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        (folder / f"f{k}.txt").write_bytes("".join(v + "\n" for v in values[a:b]).encode())
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # batches lie across splits
    try:
        with pytest.raises(Exception, match="stopped on purpose"):
            load_text_files(spark, str(folder), STANDARD, loader(tmp_path, Stops), size=300, connections=1)
        target = loader(tmp_path)
        report = load_text_files(spark, str(folder), STANDARD, target, size=300)
        assert report.agg(F.sum("row_count")).first()[0] == len(values)
        assert sorted(target.rows()) == parsed(spark, values)
        load_text_files(spark, str(folder), STANDARD, target, size=300)
        assert len(target.rows()) == len(values)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    (folder / "f0.txt").write_text("another line\n")
    with pytest.raises(Exception, match="on record with other rows"):
        load_text_files(spark, str(folder), STANDARD, target, size=300)
    assert len(target.rows()) == len(values)


def wanted_pending(spark, base):
    """Values of the latest delivery of each file without a committed batch."""
    lines = spark.read.parquet(f"{base}/feed_lines.parquet").collect()
    done = {r.file_name for r in spark.read.parquet(f"{base}/load_log.parquet").collect() if r.status == "committed"}
    latest = {}
    for r in lines:
        latest[r.file_name] = max(r.received_at, latest.get(r.file_name, r.received_at))
    return latest, [r for r in lines if r.file_name not in done and r.received_at == latest[r.file_name]]
