"""Lines whose fields outgrew their widths, against a search of all ways to cut them."""

from __future__ import annotations

import random

from linecut.functions.overlong import ID, only_reading
from linecut.layout import STANDARD, Field, Layout
from linecut.plans.checks import recover_overlong_records

GROWN = (1, 5)


def readings(line, layout, k=0, at=0):
    """All ways to cut the line from ``at`` on into the fields from ``k`` on."""
    width, last = layout.fields[k].width, k == len(layout.fields) - 1
    for end in range(at + width, len(line) + 1 if GROWN[0] <= k < GROWN[1] else at + width + 1):
        value = line[at:end]
        longer = len(value) > width and not value.startswith(" ") and not value.endswith(" ") and "  " not in value
        exact = len(value) == width and (ID.fullmatch(value) if k == 0 else not value.startswith(" ") or not value.strip(" "))
        if longer or exact:
            if last:
                yield from [[value]] if end == len(line) else []
            elif line[end : end + 1] == " ":
                yield from ([value, *rest] for rest in readings(line, layout, k + 1, end + 1))


def test_short_layout_against_all_cuts():
    widths, fields, at = [2, 2, 2, 3, 2, 1, 2], [], 0
    for k, w in enumerate(widths):
        fields.append(Field(f"f{k}", at, w, w + 1))
        at += w + 1
    layout, rng, found = Layout("short", tuple(fields)), random.Random(1), 0
    for _ in range(20_000):
        line = rng.choice([" 1", "12"]) + " " + "".join(rng.choice("ab  c") for _ in range(rng.randint(18, 25)))
        ways = list(readings(line, layout))
        assert only_reading(line, layout, GROWN) == (ways[0] if len(ways) == 1 else None)
        found += len(ways) == 1
    assert found > 50


def test_long_lines_take_time_in_proportion():
    assert only_reading("       1 " + "ab " * 300_000, STANDARD, GROWN) is None


def test_delivered_lines_against_all_cuts(spark, sf_small):
    from linecut.functions.text import clean_line

    lines = spark.read.parquet(f"{sf_small}/feed_lines.parquet").select("file_name", "line_no", clean_line("value").alias("line")).collect()
    want = []
    for r in lines:
        ways = list(readings(r.line, STANDARD)) if 120 < len(r.line) < 400 else []
        if len(ways) == 1:
            id_, *texts, state, zip_code = (v.strip() for v in [*ways[0][:-1], ways[0][-1][:5]])
            want.append((r.file_name, r.line_no, id_, *texts, state, zip_code.zfill(5)))
    got = [(r.file_name, r.line_no, *r[3:]) for r in recover_overlong_records(spark, sf_small).collect()]
    assert sorted(got) == sorted(want) and want


def test_only_lines_with_too_many_characters_are_cut(spark, data_root, tmp_path):
    # Made-up customers; accents take more bytes but no more characters.
    fits = f"{1:>8} {'Zoë':<20} {'Peña':<20} {'8 Quarry Lane':<30} {'Västmere':<20} {'NY':<6} {'10931':<10}"
    grown = fits.replace(f"{'Västmere':<20}", "Västmere upon the Long Water")
    rows = [(n, value) for n, value in enumerate([fits, grown, f"﻿{fits}\r", f"﻿{grown}\r", None, "", grown])]
    feed = spark.createDataFrame(rows, "line_no bigint, value string")
    feed.selectExpr("'a.txt' AS file_name", "timestamp_seconds(1) AS received_at", "*").write.parquet(f"{tmp_path}/feed_lines.parquet")
    spark.read.parquet(f"{data_root}/odd/layout_fields.parquet").write.parquet(f"{tmp_path}/layout_fields.parquet")
    found = recover_overlong_records(spark, str(tmp_path))
    assert sorted((r.line_no, r.last_name, r.city, r.zip_code) for r in found.collect()) == [(n, "Peña", "Västmere upon the Long Water", "10931") for n in (1, 3, 6)]
