"""Column functions agree with Python's string methods, on generated and odd strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linecut.functions import (
    UNICODE_WHITESPACE,
    clean_line,
    join_fields,
    left_justify,
    right_justify,
    slice_chars,
    strip_ws,
    utf8_bytes,
    zero_fill,
)

# Text mixing ASCII, the whitespace set, accents, non-Latin letters, emoji and
# code points that look blank but are not whitespace (U+200B, U+FEFF).
ALPHABET = st.sampled_from(
    list("abcXYZ09 -+.,'\"\\") + list(UNICODE_WHITESPACE) + ["é", "ß", "中", "Ж", "😀", "​", "﻿"]
)
TEXT = st.text(alphabet=ALPHABET, max_size=40)

ODD = [
    "",
    " ",
    "\t\n",
    " x　",
    "​x​",
    "﻿abc",
    "😀 é 中",
    "-12",
    "+7",
    "501",
    "123456",
    "-",
    "AB",
    "10458-1234",
    "abc\r",
    "﻿abc\r",
    "x\r\r",
]


def run(spark, values, *exprs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [tuple(r)[1:] for r in sorted(df.select("i", *exprs).collect())]


@settings(max_examples=4, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=150))
def test_strip_matches_python(spark, values):
    values = values + ODD
    got = run(spark, values, strip_ws("s"))
    assert [g[0] for g in got] == [v.strip() for v in values]


@settings(max_examples=4, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=150), st.integers(0, 12), st.integers(0, 12))
def test_slice_matches_python(spark, values, a, width):
    values = values + ODD
    got = run(spark, values, slice_chars("s", a, a + width))
    assert [g[0] for g in got] == [v[a : a + width] for v in values]


@settings(max_examples=4, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=150))
def test_padding_and_zero_fill_match_python(spark, values):
    values = values + ODD
    got = run(spark, values, zero_fill("s", 5), right_justify("s", 8), left_justify("s", 20), utf8_bytes("s"))
    assert [g[0] for g in got] == [v.zfill(5) for v in values]
    assert [g[1] for g in got] == [v.rjust(8) for v in values]
    assert [g[2] for g in got] == [v.ljust(20) for v in values]
    assert [g[3] for g in got] == [len(v.encode("utf-8")) for v in values]


def test_strip_is_idempotent_and_leaves_no_whitespace_at_ends(spark):
    got = run(spark, ODD, strip_ws(strip_ws("s")), strip_ws("s"))
    for twice, once in got:
        assert twice == once
        assert once == "" or (once[0] not in UNICODE_WHITESPACE and once[-1] not in UNICODE_WHITESPACE)


def test_zero_fill_examples(spark):
    values = ["", "501", "-12", "AB", "12345", "123456", "+7", "-", "10458-1234"]
    got = [g[0] for g in run(spark, values, zero_fill("s", 5))]
    assert got == ["00000", "00501", "-0012", "000AB", "12345", "123456", "+0007", "-0000", "10458-1234"]


def test_clean_line_drops_one_cr_and_one_bom(spark):
    values = ["abc\r", "﻿abc\r", "x\r\r", "﻿﻿y", "plain", "", "\r"]
    got = [g[0] for g in run(spark, values, clean_line("s"))]
    assert got == ["abc", "abc", "x\r", "﻿y", "plain", "", ""]


def test_join_fields_keeps_a_place_for_null(spark):
    df = spark.createDataFrame([("a", None, "c"), (None, None, None)], "x string, y string, z string")
    got = [r[0] for r in df.select(join_fields(["x", "y", "z"])).collect()]
    assert got == ["a  c", "  "]


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    row = df.select(strip_ws("s"), zero_fill("s", 5), slice_chars("s", 0, 3), F.lit(1)).first()
    assert row[0] is None and row[1] is None and row[2] is None
