"""Parsing both customer layouts, edge lines, line checks and layout tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linecut.functions.checks import misfit_reason, separator_pattern, separators_ok
from linecut.layout import COMPACT, STANDARD, layout_from_table
from linecut.sinks.fixed_width import format_line
from linecut.sources.fixed_width import parse_lines, read_fixed_width
from linecut.sources.tables import load_layout

# Names, addresses and ZIP codes below are made up for the tests.
FIELDS = ["id", "first_name", "last_name", "address", "city", "state", "zip_code"]


def placed(width, parts):
    """A blank line of that width with each (start, text) written over it."""
    line = [" "] * width
    for start, text in parts:
        line[start : start + len(text)] = text
    return "".join(line)


def std_line(id_, *values):
    return placed(120, [(8 - len(str(id_)), str(id_)), *zip((9, 30, 51, 82, 103, 110), values, strict=True)])


def compact_line(id_, *values):
    return placed(109, [(2 - len(str(id_)), str(id_)), *zip((3, 24, 45, 76, 97, 104), values, strict=True)])


def parse(spark, lines, layout=STANDARD, fill=True):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    return [tuple(r)[1:] for r in sorted(parse_lines(df, layout, fill=fill, keep=("i",)).collect())]


def test_standard_line_parses_to_its_fields(spark):
    line = std_line(7, "Ada", "Okafor", "12 Harbor Rd", "Northfield", "NY", "10458")
    assert len(line) == 120
    assert parse(spark, [line]) == [("7", "Ada", "Okafor", "12 Harbor Rd", "Northfield", "NY", "10458")]


def test_compact_line_parses_to_its_fields(spark):
    line = compact_line(7, "Ada", "Okafor", "12 Harbor Rd", "Northfield", "NY", "10458")
    assert len(line) == 109
    assert parse(spark, [line], COMPACT) == [("7", "Ada", "Okafor", "12 Harbor Rd", "Northfield", "NY", "10458")]


def test_compact_line_read_with_standard_layout_is_garbled(spark):
    line = compact_line(4, "Ines", "Vogt", "8 Quarry Lane", "Westmere", "NY", "10931")
    parsed = parse(spark, [line])[0]
    assert parsed[5] != "NY"
    assert parsed[6] == "00000"


@pytest.mark.parametrize(
    "zip_written, filled, raw",
    [("501", "00501", "501"), ("-12", "-0012", "-12"), ("AB", "000AB", "AB"), ("10458-1234", "10458", "10458"), ("", "00000", "")],
)
def test_zip_edge_values(spark, zip_written, filled, raw):
    line = std_line(1, "A", "B", "C", "D", "NY", zip_written)
    assert parse(spark, [line])[0][6] == filled
    assert parse(spark, [line], fill=False)[0][6] == raw


def test_blank_and_cut_off_lines_are_parsed_not_rejected(spark):
    cut = std_line(3, "Ada", "Okafor", "12 Harbor Rd", "X", "NY", "1")[:60]
    got = parse(spark, ["", cut])
    assert got[0] == ("", "", "", "", "", "", "00000")
    assert got[1][:3] == ("3", "Ada", "Okafor") and got[1][3] == "12 Harbor" and got[1][4:6] == ("", "")


def test_padding_with_tab_or_nbsp_is_stripped_and_text_after_120_ignored(spark):
    line = std_line(5, "Ada", "Okafor", "1 Rd", "Town", "NY", "10458")
    tabbed = line[:8] + "\t" + line[9:] + " trailing junk"
    nbsp = line[:12] + " " + line[13:]
    got = parse(spark, [tabbed, nbsp])
    assert got[0][0] == "5" and got[0][6] == "10458"
    assert got[1][1] == "Ada"


def test_non_ascii_names_keep_later_fields_aligned(spark):
    line = std_line(9, "Zoë😀", "Ниязов", "1 Rd", "Town", "ny", "00042")
    line = line.replace("       9", "00000009")
    got = parse(spark, [line])[0]
    assert got == ("00000009", "Zoë😀", "Ниязов", "1 Rd", "Town", "ny", "00042")


def test_crlf_and_byte_order_mark_are_dropped_before_cutting(spark):
    line = std_line(1, "Ada", "Okafor", "1 Rd", "Town", "NY", "10458")
    got = parse(spark, ["﻿" + line + "\r"])
    assert got[0] == ("1", "Ada", "Okafor", "1 Rd", "Town", "NY", "10458")


def test_misfit_reasons_in_order(spark):
    good = std_line(12, "Ada", "Okafor", "1 Rd", "Town", "NY", "10458")
    shifted = std_line(12, "A" * 25, "Okafor", "1 Rd", "Town", "NY", "10458")
    bad_id = std_line("12x", "Ada", "Okafor", "1 Rd", "Town", "NY", "10458")
    long_id = "123456789" + good[8:]
    lines = [good, "   \t ", good[:100], shifted, bad_id, long_id, good[:115]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, l string")
    got = [r[1] for r in sorted(df.select("i", misfit_reason(F.col("l"))).collect())]
    assert got == [None, "blank", "short", "separator", "id", "separator", None]


def test_separator_regex_counts_code_points(spark):
    assert separator_pattern([2, 5]) == "(?s)^.{2} .{2} "
    df = spark.createDataFrame([("😀é x\n z",), ("ab  cd",)], "l string")
    got = [r[0] for r in df.select(separators_ok(F.col("l"), [2, 5])).collect()]
    assert got == [True, False]


def test_layout_table_matches_presets(spark, sf_small):
    assert load_layout(spark, sf_small, "standard") == STANDARD
    assert load_layout(spark, sf_small, "compact") == COMPACT


def test_layout_table_copies_collapse(spark):
    rows = [("x", 1, "id", 0, 3, 4, "right", None), ("x", 1, "id", 0, 3, 4, "right", None), ("x", 2, "name", 4, 5, 5, "left", None)]
    table = spark.createDataFrame(
        rows, "layout string, field_no bigint, field string, start bigint, width bigint, read_width bigint, align string, fill_to bigint"
    )
    layout = layout_from_table(table, "x")
    assert layout.names == ["id", "name"] and layout.separator_positions == [3]
    with pytest.raises(ValueError):
        layout_from_table(table, "missing")


def test_write_then_read_is_identity_for_values_that_fit(spark, tmp_path):
    records = [
        ("1", "Ada", "Okafor", "12 Harbor Rd", "Northfield", "NY", "10458"),
        ("99999999", "Zoë", "中村", "", "Bay", "", "00501"),
        ("42", "a b", "c  d", "x" * 30, "y" * 20, "TXTXTX", "-0012"),
    ]
    df = spark.createDataFrame(records, ", ".join(f"{c} string" for c in FIELDS))
    path = str(tmp_path / "out")
    df.select(format_line(STANDARD).alias("value")).write.text(path)
    back = sorted(tuple(r) for r in read_fixed_width(spark, path, STANDARD).collect())
    assert back == sorted(records)
