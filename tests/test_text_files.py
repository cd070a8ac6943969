"""Reading delivered text files directly: lines, line numbers, sizes and parsing."""

from __future__ import annotations

import os

from linecut.layout import STANDARD
from linecut.sources.fixed_width import file_sizes, parse_lines, read_text_lines


def write_file(path, text: str, newline: str, bom: bool = False, final_newline: bool = True) -> list[str]:
    lines = text.split("\n")
    body = newline.join(lines) + (newline if final_newline else "")
    with open(path, "wb") as fh:
        fh.write((b"\xef\xbb\xbf" if bom else b"") + body.encode("utf-8"))
    return lines


def test_line_numbers_follow_each_file_across_many_splits(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    expected = {}
    for k, newline in enumerate(["\n", "\r\n", "\n"]):
        rows = [f"{k}-{i:05d} " + ("é" * (i % 7)) if i % 11 != 5 else "" for i in range(1, 3001 + k * 777)]
        path = str(folder / f"f{k}.txt")
        write_file(path, "\n".join(rows), newline, bom=(k == 1), final_newline=(k != 2))
        expected[path] = [row + newline[:-1] for row in rows]  # only a line feed ends a line
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, str(folder), with_line_no=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_name.replace("file:", ""), []).append((r.line_no, r.value))
    assert set(by_file) == set(expected)
    for path, lines in expected.items():
        numbered = sorted(by_file[path])
        assert [n for n, _ in numbered] == list(range(1, len(lines) + 1))
        values = [v for _, v in numbered]
        if values and values[0].startswith("﻿"):
            values[0] = values[0][1:]
        assert values == lines


def test_sizes_and_parsing_of_text_files(spark, tmp_path):
    # A made-up customer record.
    line = "       1 Ada                  Okafor               12 Harbor Rd                   Northfield           NY     501       "
    path = str(tmp_path / "cust.txt")
    write_file(path, "\n".join([line, "", line]), "\r\n")
    sizes = file_sizes(spark, path).first()
    assert sizes.bytes == os.path.getsize(path)
    parsed = parse_lines(read_text_lines(spark, path), STANDARD).collect()
    assert [tuple(r) for r in parsed] == [
        ("1", "Ada", "Okafor", "12 Harbor Rd", "Northfield", "NY", "00501"),
        ("", "", "", "", "", "", "00000"),
        ("1", "Ada", "Okafor", "12 Harbor Rd", "Northfield", "NY", "00501"),
    ]


def test_latin1_file_keeps_its_fields_in_place(spark, tmp_path):
    # A made-up record whose accented letter is one byte that isn't UTF-8.
    line = f"{7:>8} {'José':<20} {'Vega':<20} {'8 Quarry Lane':<30} {'Westmere':<20} {'NY':<6} {'10931':<10}"
    (tmp_path / "a.txt").write_bytes(line.encode("latin-1") + b"\n")
    from linecut.layout import STANDARD
    from linecut.sources.fixed_width import read_fixed_width

    row = read_fixed_width(spark, str(tmp_path), STANDARD).first()
    assert (row.state, row.zip_code, row.last_name) == ("NY", "10931", "Vega")


def test_a_carriage_return_inside_a_line_ends_it_nowhere(spark, tmp_path):
    from linecut.plans.text_files import text_file_report
    from linecut.sources.fixed_width import read_fixed_width

    (tmp_path / "a.txt").write_bytes(b"one\rtwo\r\nthree\n")
    assert read_fixed_width(spark, str(tmp_path), STANDARD).count() == 2
    assert text_file_report(spark, str(tmp_path), STANDARD).first().records == 2
    assert read_text_lines(spark, str(tmp_path), with_line_no=True).count() == 2
