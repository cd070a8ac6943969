"""Archived files byte for byte, linked customer ids against a plain search, and partitions that are even."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from linecut.plans import archive as archive_module
from linecut.plans.archive import archive_files, archive_report, restore_files
from linecut.plans.customers import even_partitions, parsed_feed, partition_sizes
from linecut.plans.history import link_customers


def test_files_come_back_from_the_archive_whatever_their_bytes(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    made = {f"f{k}.txt": os.urandom(300 * k) + b"\n\r\n\x00" * k for k in range(1, 40)}
    for name, data in made.items():
        (landing / name).write_bytes(data)
    archive = str(tmp_path / "archive")
    assert archive_files(spark, str(landing), archive) == 1
    restored = restore_files(spark, archive)
    assert {os.path.basename(r.path): bytes(r.content) for r in restored.collect()} == made
    one = restored.where("path LIKE '%/f7.txt'").first().path
    assert [bytes(r.content) for r in restore_files(spark, archive, [one]).collect()] == [made["f7.txt"]]
    lines = {os.path.basename(r.path): (r.bytes, r.lines) for r in archive_report(restored).collect()}
    assert lines == {name: (len(data), data.count(b"\n")) for name, data in made.items()}


def test_an_archive_of_several_files_splits_paths_without_reading_contents_for_it(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    made = {f"{name}{k:02d}.txt": os.urandom(1000) + b"\n" for k in range(30) for name in ("a", "é", "\U0001f4c4")}
    for name, data in made.items():
        (landing / name).write_bytes(data)
    ranged, frame = [], type(spark.range(0))
    split = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda df, *to: ranged.append(df.columns) or split(df, *to))
    monkeypatch.setattr(archive_module, "FILE_BYTES", 20_000)
    archive = str(tmp_path / "archive")
    assert archive_files(spark, str(landing), archive) == 5
    assert ranged == [["file_name"]]  # Spark reads what it splits by range once more, to find the ranges

    rows = spark.read.parquet(archive).select("path", "_metadata.file_name").collect()
    parts = [sorted(r.path for r in rows if r.file_name == part) for part in {r.file_name for r in rows}]
    assert len(parts) == 5 and sum(sorted(parts), []) == sorted(r.path for r in rows)
    assert sorted(bytes(r.content) for r in restore_files(spark, archive).collect()) == sorted(made.values())


def test_line_feeds_are_counted_as_bytes(spark):
    # Made-up contents, some of them cut off in the middle of a character.
    contents = {"none": None, "empty": b"", "cut": b"\n\xe2\n\xf0\x9f\n", "plain": b"a\r\n\nb"}
    rows = spark.createDataFrame([(k, v and bytearray(v)) for k, v in contents.items()], "path string, content binary")
    report = archive_report(rows)
    assert {r.path: (r.bytes, r.lines) for r in report.collect()} == {"none": (None, None), "empty": (0, 0), "cut": (6, 3), "plain": (5, 2)}
    assert "decode" not in report._jdf.queryExecution().toString().lower()  # that would copy each file into a text first


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_linked_customers_equal_a_plain_search(spark, data_root, folder):
    base, groups = os.path.join(data_root, folder), defaultdict(set)
    for r in parsed_feed(spark, base).collect():
        number = r.id.lstrip("0")
        if number.isascii() and number.isdigit() and r.first_name and r.last_name and r.address:
            groups[r.first_name, r.last_name, r.address].add(int(number))
    customers = []
    for ids in map(set, groups.values()):
        apart = [c for c in customers if not c & ids]
        customers = [*apart, ids.union(*(c for c in customers if c & ids))]
    want = {(str(i), str(min(c)), len(c)) for c in customers if len(c) > 1 for i in c}
    got = [tuple(r) for r in link_customers(spark, base).collect()]
    assert len(set(got)) == len(got) and set(got) == want


def test_records_spread_evenly(spark, sf_small):
    sizes = [r.rows for r in even_partitions(spark, sf_small, 16).collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 16
    whole = partition_sizes(parsed_feed(spark, sf_small).coalesce(1)).first()
    assert sum(sizes) == whole.rows
