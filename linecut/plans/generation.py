"""Generated test files of known content and size, from the template rows and
the size requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecut.functions.checks import misfit_reason
from linecut.functions.text import clean_line, slice_chars
from linecut.layout import Layout, layouts_from_table
from linecut.operators.ordinal import with_row_index
from linecut.session import new_run_dir
from linecut.sinks.fixed_width import format_line, write_lines
from linecut.sources import generate
from linecut.sources.tables import load_layout, read_table

TEMPLATE_FIELDS = ["first_name", "last_name", "address", "city", "state", "zip_code"]


def _layouts(spark: SparkSession, base_dir: str) -> list[Layout]:
    return layouts_from_table(read_table(spark, base_dir, "layout_fields"))


def generate_records(spark: SparkSession, base_dir: str, n: int = 1_000_003) -> DataFrame:
    """Records with ids 1..n, record i taking template (i - 1) mod 5."""
    templates = read_table(spark, base_dir, "record_templates")
    records = generate.generate_records(spark, templates, n)
    return records.select("id", *TEMPLATE_FIELDS)


GENERATE_RECORDS_SQL = (
    "SELECT r.range AS id, t.first_name, t.last_name, t.address, t.city, t.state, t.zip_code "
    "FROM range(1, 1000004) r JOIN record_templates t ON t.template_no = (r.range - 1) % 5"
)


def generate_to_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each size request: rows of whole template cycles that fit, and the file's exact bytes."""
    templates = read_table(spark, base_dir, "record_templates")
    sizes = generate.layout_sizes(templates, _layouts(spark, base_dir))
    planned = generate.plan_sizes(read_table(spark, base_dir, "size_requests"), sizes)
    return planned.select("request_id", "rows", "file_bytes")


def _record_sql(width_id: int, widths: list[int], id_expr: str) -> str:
    parts = [f"CASE WHEN length({id_expr}) >= {width_id} THEN {id_expr} ELSE lpad({id_expr}, {width_id}, ' ') END"]
    for name, w in zip(TEMPLATE_FIELDS, widths):
        parts.append(f"CASE WHEN length({name}) >= {w} THEN {name} ELSE rpad({name}, {w}, ' ') END")
    return "concat_ws(' ', " + ", ".join(parts) + ")"


GENERATE_TO_SIZE_SQL = (
    "WITH rb AS (SELECT 'standard' AS layout, strlen(" + _record_sql(8, [20, 20, 30, 20, 6, 10], "'1'") + ") + 1 AS b "
    "FROM record_templates WHERE template_no = 0 UNION ALL SELECT 'compact', strlen("
    + _record_sql(2, [20, 20, 30, 20, 6, 5], "'1'")
    + ") + 1 FROM record_templates WHERE template_no = 0), "
    "p AS (SELECT r.request_id, r.layout, CAST(floor(r.target_bytes / (rb.b * 5)) * 5 AS BIGINT) AS rows "
    "FROM size_requests r JOIN rb USING (layout)) "
    "SELECT p.request_id, p.rows, CAST(coalesce((SELECT sum(strlen(CASE WHEN p.layout = 'standard' THEN "
    + _record_sql(8, [20, 20, 30, 20, 6, 10], "CAST(g.range AS VARCHAR)")
    + " ELSE "
    + _record_sql(2, [20, 20, 30, 20, 6, 5], "CAST(g.range AS VARCHAR)")
    + " END) + 1) FROM range(1, p.rows + 1) g JOIN record_templates t ON t.template_no = (g.range - 1) % 5), 0) AS BIGINT) "
    "AS file_bytes FROM p"
)


def generate_customer_file(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """For each size request, write a fixed-width file of whole template cycles
    (one text file per request, ids in order, LF line ends) and return its
    records: request_id, id and line.

    Records are generated in parallel chunks. Those of a request then meet in the
    task that writes its file, sorted by id, so order holds when the sort spills.
    """
    layouts = _layouts(spark, base_dir)
    templates = read_table(spark, base_dir, "record_templates")
    sizes = generate.layout_sizes(templates, layouts)
    planned = generate.plan_sizes(read_table(spark, base_dir, "size_requests"), sizes)
    planned = planned.select("request_id", "layout", "rows")
    out = out_dir or new_run_dir(spark, "generated")
    records = generate.request_records(planned, templates, layouts).select("request_id", "id", "line")
    ordered = records.repartition("request_id").sortWithinPartitions("request_id", "id")
    write_lines(ordered, out, partition_by=["request_id"], mode=mode)
    return records


GENERATE_CUSTOMER_FILE_SQL = (
    "WITH rb AS (SELECT 'standard' AS layout, strlen(" + _record_sql(8, [20, 20, 30, 20, 6, 10], "'1'") + ") + 1 AS b "
    "FROM record_templates WHERE template_no = 0 UNION ALL SELECT 'compact', strlen("
    + _record_sql(2, [20, 20, 30, 20, 6, 5], "'1'")
    + ") + 1 FROM record_templates WHERE template_no = 0), "
    "p AS (SELECT r.request_id, r.layout, CAST(floor(r.target_bytes / (rb.b * 5)) * 5 AS BIGINT) AS rows "
    "FROM size_requests r JOIN rb USING (layout)) "
    "SELECT p.request_id, g.range AS id, CASE WHEN p.layout = 'standard' THEN "
    + _record_sql(8, [20, 20, 30, 20, 6, 10], "CAST(g.range AS VARCHAR)")
    + " ELSE "
    + _record_sql(2, [20, 20, 30, 20, 6, 5], "CAST(g.range AS VARCHAR)")
    + " END AS line FROM p, LATERAL (SELECT range FROM range(1, p.rows + 1)) g "
    "JOIN record_templates t ON t.template_no = (g.range - 1) % 5"
)


def generate_realistic_feed(
    spark: SparkSession, base_dir: str, n: int = 1_000_000, seed: int = 0, out_dir: str | None = None, mode: str | None = None
) -> DataFrame:
    """Write a test file of ``n`` lines with the values, hot cities and faults of the delivered files, and return its lines.

    Every record draws a delivered line by a hash of its number and the seed, so all
    records are made in parallel and come out the same again. If that line is faulty, it is taken as
    it is. Else the record gets its number as id, and its names, address, ZIP and city with
    state from five lines drawn anew: each occurs as often as in the feed, but no real customer is copied.
    """
    layout = load_layout(spark, base_dir, "standard")
    if len(str(n)) > layout.fields[0].width:
        raise ValueError(f"ids up to {n} don't fit their field")
    lines = read_table(spark, base_dir, "feed_lines").select(clean_line("value").alias("line"))
    judged = lines.withColumn("fits", misfit_reason(F.col("line"), layout).isNull())
    indexed = with_row_index(judged, [F.desc("fits"), "line"], "at")
    total, fitting = indexed.agg(F.count(F.lit(1)), F.count_if("fits")).first()
    if not total:
        raise ValueError("there are no delivered lines to learn from")

    def draw(part: str | Column, among: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "record_no", part), F.lit(max(among, 1)))

    parts = ["first_name", "last_name", "address", "city", "zip_code"]
    records = spark.range(1, n + 1).withColumnRenamed("id", "record_no").withColumn("at", draw(F.lit("line"), total))
    faulty = F.col("at") >= fitting
    drawn = records.select("record_no", F.explode(F.when(faulty, F.array(F.lit("line"))).otherwise(F.array(*map(F.lit, parts)))).alias("part"), "at")
    drawn = drawn.select("record_no", "part", F.when(F.col("part") == "line", F.col("at")).otherwise(draw("part", fitting)).alias("at"))
    found = drawn.join(indexed, "at").select("record_no", "part", "line")
    taken = [F.max(F.when(F.col("part") == "line", F.col("line"))).alias("line")]
    for f in layout.fields[1:]:
        value = F.trim(slice_chars("line", f.start, f.start + min(f.width, f.read_width)))
        taken.append(F.max(F.when(F.col("part") == ("city" if f.name == "state" else f.name), value)).alias(f.name))
    made = found.groupBy("record_no").agg(*taken).withColumn("id", F.col("record_no").cast("string"))
    made = made.select("record_no", F.coalesce("line", format_line(layout, check_breaks=False)).alias("line"))

    out, mode = (new_run_dir(spark, "realistic-feed"), "overwrite") if out_dir is None else (out_dir, mode or "errorifexists")
    made.write.mode(mode).parquet(f"{out}/records")
    kept = spark.read.parquet(f"{out}/records")
    write_lines(kept.repartitionByRange("record_no").sortWithinPartitions("record_no").select("line"), f"{out}/text", mode=mode)
    return kept


# Jobs of this module that need only a session and the folder of the tables.
JOBS = [
    "generate_records",
    "generate_to_size",
    "generate_customer_file",
    "generate_realistic_feed",
]
