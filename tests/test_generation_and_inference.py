"""Generated files against a plain Python generator, and layout inference on
files whose layout is known."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linecut.layout import COMPACT, STANDARD, Layout
from linecut.plans.inference import infer_boundaries
from linecut.sources import generate

# Template records made up for the tests.
TEMPLATES = [
    (0, "Ada", "Okafor", "12 Harbor Rd", "Northfield", "NY", "10458"),
    (1, "Zoë", "Marin", "7 Vine Ave", "Westbrook", "CA", "94107"),
    (2, "Priya", "Raman", "880 Mesa Dr", "Red Bluff", "TX", "73301"),
    (3, "Tomas", "Novak", "45 Coral Way", "Bayview", "FL", "33133"),
    (4, "Mei", "Tanaka", "309 Mill Ln", "Lakeside", "OH", "44101"),
]
TEMPLATE_SCHEMA = "template_no bigint, first_name string, last_name string, address string, city string, state string, zip_code string"


def python_line(layout: Layout, i: int) -> str:
    t = TEMPLATES[(i - 1) % 5]
    parts = [str(i).rjust(layout.fields[0].width)]
    parts += [v.ljust(f.width) for v, f in zip(t[1:], layout.fields[1:])]
    return " ".join(parts)


def python_plan(layout: Layout, target: int) -> tuple[int, int]:
    record = len((python_line(layout, 1) + "\n").encode("utf-8"))
    rows = target // (record * 5) * 5
    return rows, sum(len((python_line(layout, i) + "\n").encode("utf-8")) for i in range(1, rows + 1))


@pytest.fixture()
def templates(spark):
    return spark.createDataFrame(TEMPLATES, TEMPLATE_SCHEMA)


def test_generate_records_cycles_templates(spark, templates):
    got = generate.generate_records(spark, templates, 13, chunk=4).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, 14))
    assert [r.city for r in got[:6]] == ["Northfield", "Westbrook", "Red Bluff", "Bayview", "Lakeside", "Northfield"]
    assert generate.generate_records(spark, templates, 0).count() == 0


@pytest.mark.parametrize("target", [0, 604, 605, 1210, 65536, 250_000])
def test_sizes_and_lines_match_a_python_generator(spark, templates, target):
    requests = spark.createDataFrame([(1, "standard", target), (2, "compact", target)], "request_id bigint, layout string, target_bytes bigint")
    sizes = generate.layout_sizes(templates, [STANDARD, COMPACT])
    planned = generate.plan_sizes(requests, sizes)
    got = {r.request_id: (r.rows, r.file_bytes) for r in planned.collect()}
    assert got[1] == python_plan(STANDARD, target)
    assert got[2] == python_plan(COMPACT, target)
    lines = generate.request_records(planned.select("request_id", "layout", "rows"), templates, [STANDARD, COMPACT], chunk=333)
    by_request = {1: STANDARD, 2: COMPACT}
    for r in lines.filter(F.col("id") % 97 == 1).collect():
        assert r.line == python_line(by_request[r.request_id], r.id)
    assert lines.count() == got[1][0] + got[2][0]


def test_inference_finds_the_layout_of_clean_and_slightly_dirty_files(spark):
    rows = []
    for i in range(1, 400):
        rows.append(("std", python_line(STANDARD, i)))
        rows.append(("cmp", python_line(COMPACT, i % 99 + 1)))
    rows += [("std", "HDR header line"), ("std", python_line(STANDARD, 5).replace("Ada ", "Adalbertine-Augusta "))]
    df = spark.createDataFrame(rows, "file_name string, line string").withColumn("received_at", F.lit("2026-03-01 08:00:00").cast("timestamp"))
    got = {r.file_name: r.field_starts for r in infer_boundaries(df).collect()}
    assert got["std"] == [f.start for f in STANDARD.fields]
    assert got["cmp"] == [f.start for f in COMPACT.fields]


def test_inferred_layout_agrees_with_detection_when_there_are_enough_lines(spark, odd_dir):
    from linecut.plans import deliveries
    from linecut.plans.inference import infer_layout

    detected = {(r.file_name, r.received_at): r.layout for r in deliveries.detect_file_layout(spark, odd_dir).collect()}
    for r in infer_layout(spark, odd_dir).collect():
        if r.lines >= 10:
            assert r.layout == detected[(r.file_name, r.received_at)]
        assert r.field_starts[0] == 0


def test_three_lines_are_enough_for_field_starts(spark):
    # Made-up records whose values fill different widths.
    rows = [("7", "Ada", "Okafor"), ("12345678", "Maximiliana-Theodora", "Vogt-von-Hohenstein"), ("42", "Jo", "Li")]
    lines = [("f", f"{i:>8} {a:<20} {b:<20}") for i, a, b in rows]
    df = spark.createDataFrame(lines, "file_name string, line string").withColumn("received_at", F.lit("2026-03-01 08:00:00").cast("timestamp"))
    assert infer_boundaries(df).first().field_starts == [0, 9, 30]


def test_every_layout_gets_its_requests(spark):
    from linecut.layout import layouts_from_table
    from linecut.sources.generate import layout_sizes, plan_sizes

    fields = [(f"l{i:03}", n, name, 5 * n, 4, 5, "left", None) for i in range(104) for n, name in enumerate(["id", "city"])]
    table = spark.createDataFrame(fields * 2, "layout string, field_no bigint, field string, start bigint, width bigint, read_width bigint, align string, fill_to bigint")
    templates = spark.createDataFrame([(0, "Rome")], "template_no bigint, city string")
    requests = spark.createDataFrame([(i, f"l{i:03}", 1000) for i in range(104)], "request_id bigint, layout string, target_bytes bigint")
    planned = plan_sizes(requests, layout_sizes(templates, layouts_from_table(table))).collect()
    assert sorted((r.request_id, r.rows, r.file_bytes) for r in planned) == [(i, 100, 1000) for i in range(104)]


def test_one_wide_line_costs_no_further_scan(spark, tmp_path):
    from linecut.operators.profile import space_counts

    spark.createDataFrame([("a b",), ("x" * 5000 + " y",)], "line string").write.parquet(str(tmp_path / "lines"))
    counts = space_counts(spark.read.parquet(str(tmp_path / "lines")), "line")
    assert counts._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {r.position for r in counts.where("spaces > 0").collect()} == {1, 5000}
