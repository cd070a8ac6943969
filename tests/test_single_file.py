"""One CSV file for all rows, which no task writes or reads alone."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap

import pytest

from linecut.sinks import csv

SCHEMA = "id string, note string"
# Made up for the test: values that need quotes, line breaks inside quotes, null and ''.
NOTES = ["plain", 'say "hi"', "two\nlines", '"\n"\n', "a,b", "", None, " \n\n "]


@pytest.fixture
def small_parts(spark, monkeypatch):
    monkeypatch.setattr(csv, "PART_ROWS", 70)
    sizes = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def part_files(folder) -> list[str]:
    return [name for name in os.listdir(folder) if "part-" in name]


def test_one_file_holds_every_row(spark, small_parts, tmp_path):
    rows = [(str(i), NOTES[i * i % 11 % len(NOTES)]) for i in range(300)]
    out = str(tmp_path / "out")
    for _ in range(2):  # the second time in place of the first
        csv.write_one_csv(spark.createDataFrame(rows, SCHEMA).repartition(3), out, mode="overwrite")
        (name,) = part_files(out)
        assert csv.count_csv_rows(spark, f"{out}/{name}") == len(rows)
        back = csv.read_csv(spark, out, spark.createDataFrame([], SCHEMA).schema)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_files_that_were_there_stay(spark, small_parts, tmp_path):
    out = str(tmp_path / "out")
    csv.write_one_csv(spark.createDataFrame([("1", "old")], SCHEMA), out)
    old = set(part_files(out))
    with pytest.raises(Exception, match="(?i)already exists"):
        csv.write_one_csv(spark.range(500).selectExpr("string(id)", "'new'"), out)
    csv.write_one_csv(spark.range(500).selectExpr("string(id)", "'new'"), out, mode="append")
    assert old < set(part_files(out))
    assert sum(name.startswith("part-") for name in part_files(out)) == 2


def test_no_rows_give_one_empty_file(spark, tmp_path):
    out = str(tmp_path / "out")
    csv.write_one_csv(spark.createDataFrame([], SCHEMA), out)
    (name,) = (n for n in part_files(out) if n.startswith("part-"))
    assert csv.count_csv_rows(spark, f"{out}/{name}") == 0


SCRIPT = textwrap.dedent(
    """
    import os, sys
    from pyspark.sql import SparkSession
    from linecut.layout import STANDARD
    from linecut.plans.exports import coalesce_output

    base = sys.argv[1]
    os.mkdir(f"{base}/events")
    settings = {"spark.ui.enabled": "false", "spark.checkpoint.dir": f"{base}/work", "spark.sql.files.maxPartitionBytes": "100000",
                "spark.sql.files.openCostInBytes": "0", "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file:{base}/events",
                "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false"}
    spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
    fields = [("standard", n, f.start, f.width, f.read_width, f.name, f.align, f.fill_to) for n, f in enumerate(STANDARD.fields)]
    names = "layout string, field_no int, start int, width int, read_width int, field string, align string, fill_to int"
    spark.createDataFrame(fields, names).write.parquet(f"{base}/layout_fields.parquet")
    lines = spark.range(0, 20000, 1, 8).selectExpr("lpad(id, 8, ' ') || ' Ann' AS value")
    lines.write.parquet(f"{base}/feed_lines.parquet")
    print(*coalesce_output(spark, base).first())
    spark.stop()
    """
)


def test_no_task_gets_the_whole_file(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path)], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    assert done.stdout.split()[-2:] == ["1", "20000"]
    (log,) = (tmp_path / "events").iterdir()
    tasks = [e["Task Metrics"] for e in map(json.loads, log.open()) if e["Event"] == "SparkListenerTaskEnd"]
    most = max(t["Input Metrics"]["Records Read"] + t["Shuffle Read Metrics"]["Total Records Read"] for t in tasks)
    assert most < 10000
