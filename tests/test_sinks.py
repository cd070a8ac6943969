"""Writers: fixed-width lines, exact-round-trip CSV, JDBC append and batched loads."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from linecut.layout import STANDARD
from linecut.sinks.bulk import SqliteLoader, load_batches, load_staged, remove_staging, stage_batches
from linecut.sinks.csv import read_csv, write_csv
from linecut.sinks.fixed_width import format_line

FIELDS = ["id", "first_name", "last_name", "address", "city", "state", "zip_code"]
SCHEMA = ", ".join(f"{c} string" for c in FIELDS)

# Awkward values that must survive every sink unchanged.
AWKWARD = ["", None, "a,b", 'q"r', "x\\y", "  outer spaces  ", "two\nlines", "crlf\r\nend", "é😀"]


def awkward_rows():
    return [(str(i), "F", "L", addr, "C", "NY", "00501") for i, addr in enumerate(AWKWARD)]


def test_fixed_width_line_widths_overflow_and_nulls(spark):
    df = spark.createDataFrame([("123456789", "A" * 25, None, "x", "y", "NY", "10458")], SCHEMA)
    extend, cut = df.select(format_line(STANDARD), format_line(STANDARD, on_overflow="truncate")).first()
    assert extend.startswith("123456789 " + "A" * 25 + " " + " " * 20)
    assert len(extend) == 120 + 1 + 5
    assert cut.startswith("12345678 " + "A" * 20 + " ") and len(cut) == 120
    with pytest.raises(Exception, match="wider than"):
        df.select(format_line(STANDARD, on_overflow="raise")).collect()


def test_fixed_width_refuses_line_breaks(spark):
    df = spark.createDataFrame([("1", "a\nb", "", "", "", "", "")], SCHEMA)
    with pytest.raises(Exception, match="line break"):
        df.select(format_line(STANDARD)).collect()


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(awkward_rows(), SCHEMA)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_csv_refuses_the_null_marker(spark, tmp_path):
    df = spark.createDataFrame([("1", "\\N", "", "", "", "", "")], SCHEMA)
    with pytest.raises(Exception, match="null marker"):
        write_csv(df, str(tmp_path / "csv"))


def test_batched_load_commits_each_batch_once(spark, tmp_path):
    loader = SqliteLoader(str(tmp_path / "t.db"), "customer_data", FIELDS)
    loader.create_table()
    rows = [(str(i), "F", "L", AWKWARD[i % len(AWKWARD)], "C", "NY", "1") for i in range(250)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("batch_id", (F.col("id").cast("int") / 100).cast("bigint"))
    report = load_batches(df, ["batch_id"], FIELDS, loader, str(tmp_path / "report"))
    assert sorted(tuple(r) for r in report.collect()) == [(0, 100), (1, 100), (2, 50)]
    report.collect()
    assert sorted(loader.rows(), key=repr) == sorted(rows, key=repr)


def test_staged_load_round_trips_and_keeps_files_for_retries(spark, tmp_path):
    loader = SqliteLoader(str(tmp_path / "t.db"), "customer_data", FIELDS)
    loader.create_table()
    rows = [(str(i), "F", "L", AWKWARD[i % len(AWKWARD)], "C", "NY", "1") for i in range(30)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("batch_id", (F.col("id").cast("int") % 3).cast("bigint"))
    staging = str(tmp_path / "staging")
    stage_batches(df, ["batch_id"], FIELDS, staging)
    assert len(glob.glob(os.path.join(staging, "batch_id=*", "*.csv"))) == 3
    keys = df.select("batch_id").schema
    report = load_staged(spark, staging, keys, loader, str(tmp_path / "report"))
    assert sorted(tuple(r) for r in report.collect()) == [(0, 10), (1, 10), (2, 10)]
    assert len(glob.glob(os.path.join(staging, "batch_id=*", "*.csv"))) == 3
    remove_staging(spark, staging)
    assert not os.path.exists(staging)
    assert sorted(loader.rows(), key=repr) == sorted(rows, key=repr)


def test_failing_loader_fails_the_job(spark, tmp_path):
    class Broken:
        def load_frame(self, rows, batch):
            raise RuntimeError("target unavailable")

    df = spark.createDataFrame([("1", 0)], "id string, batch_id bigint")
    with pytest.raises(PythonException, match="target unavailable"):
        load_batches(df, ["batch_id"], ["id"], Broken(), str(tmp_path / "report"))
