"""Jobs that write files: fixed-width text, CSV, per-state folders, converted
files and a validated/quarantined split of the feed.

Each job writes into a fresh folder (by default under the session's shared
checkpoint folder) and reports on what it wrote by reading the output back,
so the report shows what landed, not what was meant to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linecut import sqltext as q
from linecut.functions.checks import misfit_reason
from linecut.functions.text import clean_line, utf8_bytes
from linecut.layout import STANDARD
from linecut.plans.customers import CUSTOMER_FIELDS, parsed_compact, parsed_feed
from linecut.session import new_run_dir
from linecut.sinks.csv import count_csv_rows, read_csv, write_csv, write_one_csv
from linecut.sinks.fixed_width import format_line, write_lines
from linecut.sources.fixed_width import field_columns
from linecut.sources.tables import load_layout, read_table

CUSTOMER_SCHEMA = StructType([StructField(c, StringType(), True) for c in CUSTOMER_FIELDS])


def output_folder(spark: SparkSession, name: str, out_dir: str | None, mode: str | None) -> tuple[str, str]:
    """Where a job writes, and the write mode.

    Without ``out_dir`` the job writes into a fresh folder of its own, written
    in overwrite mode (nothing is there to remove). A caller's folder is only
    replaced when the caller asks for ``mode="overwrite"``; by default an
    existing folder is refused.
    """
    if out_dir is None:
        return new_run_dir(spark, name), "overwrite"
    return out_dir, mode or "errorifexists"


def fixed_width_write(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, mode: str | None = None
) -> DataFrame:
    """Write every target row as a standard-layout line (LF-terminated) and
    return the lines read back with their size in bytes."""
    layout = load_layout(spark, base_dir, "standard")
    out, mode = output_folder(spark, "fixed-width", out_dir, mode)
    rows = read_table(spark, base_dir, "target_rows")
    write_lines(rows.select(format_line(layout).alias("line")), out, mode=mode)
    back = spark.read.text(out)
    return back.select(F.col("value").alias("line"), (utf8_bytes("value") + 1).alias("line_bytes"))


def _formatted_sql(table: str = "target_rows") -> str:
    parts = []
    for f in STANDARD.fields:
        v = f"coalesce({f.name}, '')"
        pad = "lpad" if f.align == "right" else "rpad"
        parts.append(f"CASE WHEN length({v}) >= {f.width} THEN {v} ELSE {pad}({v}, {f.width}, ' ') END")
    return "concat_ws(' ', " + ", ".join(parts) + ")"


FIXED_WIDTH_WRITE_SQL = f"SELECT line, strlen(line) + 1 AS line_bytes FROM (SELECT {_formatted_sql()} AS line FROM target_rows)"


def csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None, mode: str | None = None) -> DataFrame:
    """Export the seven fields of every target row as headerless CSV and return
    the rows read back: NULL, '', outer spaces, commas, quotes and line breaks survive."""
    out, mode = output_folder(spark, "csv-export", out_dir, mode)
    rows = read_table(spark, base_dir, "target_rows").select(*CUSTOMER_FIELDS)
    write_csv(rows, out, mode=mode)
    return read_csv(spark, out, CUSTOMER_SCHEMA)


CSV_EXPORT_SQL = f"SELECT {', '.join(CUSTOMER_FIELDS)} FROM target_rows"


def coalesce_output(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, mode: str | None = None
) -> DataFrame:
    """Write the parsed records as one headerless CSV file; report files and rows written.

    Parsing, writing and counting are all spread over many tasks, each with a part of the file.
    """
    out, mode = output_folder(spark, "single-file", out_dir, mode)
    write_one_csv(parsed_feed(spark, base_dir), out, mode=mode)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(out).select("path").collect()
    rows = sum(count_csv_rows(spark, file.path) for file in files)
    return spark.createDataFrame([(len(files), rows)], "files int, rows bigint")


COALESCE_OUTPUT_SQL = "SELECT CAST(1 AS INTEGER) AS files, count(*) AS rows FROM feed_lines"


def export_by_state(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, mode: str | None = None
) -> DataFrame:
    """Write parsed records as standard-layout lines into one folder per state
    and report the records each folder received.

    A rebalance on state gathers each state's rows into few tasks, so a state
    gets few files, while adaptive execution splits a hot state over several
    tasks instead of one.
    """
    layout = load_layout(spark, base_dir, "standard")
    out, mode = output_folder(spark, "by-state", out_dir, mode)
    parsed = parsed_feed(spark, base_dir)
    rows = parsed.select(format_line(layout).alias("line"), "state").hint("rebalance", "state")
    write_lines(rows, out, partition_by=["state"], mode=mode)
    back = spark.read.schema("value string, state string").text(out)
    return back.groupBy(F.coalesce(F.col("state"), F.lit("")).alias("state")).agg(F.count(F.lit(1)).alias("rows"))


EXPORT_BY_STATE_SQL = f"SELECT state, count(*) AS rows FROM {q.parsed()} GROUP BY state"


def convert_compact_to_standard(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, mode: str | None = None
) -> DataFrame:
    """Rewrite the compact-layout files in the standard layout, one output folder
    per input file, lines in their original order.

    Range partitioning on (file_name, line_no) splits a large file over several
    tasks; each writes a sorted part of that file's folder, and the part files
    follow the line order.
    """
    standard = load_layout(spark, base_dir, "standard")
    out, mode = output_folder(spark, "compact-to-standard", out_dir, mode)
    parsed = parsed_compact(spark, base_dir, keep=("file_name", "line_no"))
    converted = parsed.select("file_name", "line_no", format_line(standard).alias("line"))
    ordered = converted.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    write_lines(ordered, out, partition_by=["file_name"], mode=mode)
    return converted


def _compact_to_standard_sql() -> str:
    parts = []
    for f in STANDARD.fields:
        pad = "lpad" if f.align == "right" else "rpad"
        parts.append(f"CASE WHEN length({f.name}) >= {f.width} THEN {f.name} ELSE {pad}({f.name}, {f.width}, ' ') END")
    from linecut.layout import COMPACT

    return (
        "SELECT file_name, line_no, concat_ws(' ', " + ", ".join(parts) + f") AS line FROM {q.parsed('compact_lines', COMPACT)}"
    )


CONVERT_COMPACT_TO_STANDARD_SQL = _compact_to_standard_sql()


def fixed_width_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each target row as a standard line, parse it back, and count the rows
    whose parsed fields equal the originals (NULL taken as '')."""
    layout = load_layout(spark, base_dir, "standard")
    rows = read_table(spark, base_dir, "target_rows")
    lined = rows.select(*CUSTOMER_FIELDS, format_line(layout, check_breaks=False).alias("_line"))
    parsed = field_columns(F.col("_line"), layout, fill=True)
    back = lined.select(*[F.coalesce(F.col(c), F.lit("")).alias(f"_{c}") for c in CUSTOMER_FIELDS], *parsed)
    equal = F.lit(True)
    for c in CUSTOMER_FIELDS:
        equal = equal & (F.col(c) == F.col(f"_{c}"))
    return back.agg(F.count(F.lit(1)).alias("rows"), F.count_if(equal).alias("equal_rows"))


FIXED_WIDTH_ROUNDTRIP_SQL = (
    "SELECT count(*) AS rows, count(*) FILTER (WHERE "
    + " AND ".join(f"p.{c} = coalesce(t.{c}, '')" for c in CUSTOMER_FIELDS)
    + f") AS equal_rows FROM (SELECT *, {_formatted_sql()} AS line FROM target_rows) t, "
    f"LATERAL (SELECT {q.fields('t.line')}) p"
)


def validate_and_quarantine(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, mode: str | None = None
) -> DataFrame:
    """Split the feed: lines that fit the standard layout are parsed into the good
    table; the rest go unchanged, with line number and reason, to the quarantine.
    Report per delivery the lines that landed in each.

    One pass writes both: every line is written once, into ``outcome=good`` (the
    parsed fields) or ``outcome=quarantine`` (the raw line and its reason), so a
    line lands in exactly one of them. The report reads back only the delivery
    columns and the outcome folder.
    """
    layout = load_layout(spark, base_dir, "standard")
    out, mode = output_folder(spark, "validated", out_dir, mode)
    lines = read_table(spark, base_dir, "feed_lines")
    cleaned = lines.select("file_name", "received_at", "line_no", "value", clean_line("value").alias("_line"))
    checked = cleaned.select("file_name", "received_at", "line_no", "value", "_line",
                             misfit_reason(F.col("_line"), layout).alias("reason"))
    fits = F.col("reason").isNull()
    fields = [F.when(fits, c).alias(name) for c, name in zip(field_columns(F.col("_line"), layout, fill=True), layout.names)]
    split = checked.select(
        "file_name",
        "received_at",
        "line_no",
        *fields,
        F.when(~fits, F.col("value")).alias("value"),
        "reason",
        F.when(fits, F.lit("good")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    split.write.mode(mode).partitionBy("outcome").parquet(out)
    landed = spark.read.parquet(out).select("file_name", "received_at", "outcome")
    return landed.groupBy("file_name", "received_at").agg(
        F.count_if(F.col("outcome") == F.lit("good")).alias("good"),
        F.count_if(F.col("outcome") == F.lit("quarantine")).alias("quarantined"),
    )


def good_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The parsed lines that fit, from a validated folder."""
    return spark.read.parquet(f"{out_dir}/outcome=good").drop("value", "reason")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines set aside, unchanged, with file, line number and reason."""
    return spark.read.parquet(f"{out_dir}/outcome=quarantine").select("file_name", "received_at", "line_no", "value", "reason")


VALIDATE_AND_QUARANTINE_SQL = (
    "SELECT file_name, received_at, count(*) FILTER (WHERE reason IS NULL) AS good, "
    "count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined FROM "
    f"(SELECT file_name, received_at, {q.misfit(q.clean('value'))} AS reason FROM feed_lines) GROUP BY file_name, received_at"
)


# Jobs of this module that need only a session and the folder of the tables.
JOBS = [
    "fixed_width_write",
    "csv_export",
    "coalesce_output",
    "export_by_state",
    "convert_compact_to_standard",
    "fixed_width_roundtrip",
    "validate_and_quarantine",
]
