"""Data checks a loading team runs before trusting a delivery or an earlier load.

Each names a specific way records go wrong in fixed-width feeds: ids wider than
their field push the whole record right; record numbers in compact files
outgrow their two characters; states arrive in lower or mixed case; and a
committed batch of an earlier load may not hold the lines its range covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecut import sqltext as q
from linecut.functions.checks import misfit_reason
from linecut.functions.overlong import only_reading, recovered_values
from linecut.functions.text import clean_line
from linecut.layout import COMPACT as COMPACT_LAYOUT
from linecut.layout import STANDARD as STANDARD_LAYOUT
from linecut.plans.customers import CUSTOMER_FIELDS, parsed_feed
from linecut.plans.target import latest_committed_batches, first_delivery_lines
from linecut.session import ship_code
from linecut.sources.fixed_width import field_columns
from linecut.sources.tables import load_layout, read_table

DELIVERY = ["file_name", "received_at"]
BATCH_SIZE = 20000


def wide_id_pattern(id_width: int) -> str:
    """Lines that start with optional spaces and more than ``id_width`` digits, then a space."""
    return f"^ *[0-9]{{{id_width + 1},}} "


def id_width_overflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery of the standard feed: lines, and lines whose id is wider than
    the id field, which shifts every later field of the record to the right."""
    layout = load_layout(spark, base_dir, "standard")
    lines = read_table(spark, base_dir, "feed_lines").select(*DELIVERY, clean_line("value").alias("_line"))
    wide = F.col("_line").rlike(wide_id_pattern(layout.fields[0].width))
    return lines.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("lines"), F.count_if(wide).alias("wide_id_lines"))


ID_WIDTH_OVERFLOW_SQL = (
    "SELECT file_name, received_at, count(*) AS lines, "
    f"count(*) FILTER (WHERE regexp_matches({q.clean('value')}, '^ *[0-9]{{9,}} ')) AS wide_id_lines "
    "FROM feed_lines GROUP BY file_name, received_at"
)


def compact_id_overflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact-layout deliveries whose record numbers outgrow the id field: the
    lines affected and the first line number where it happens."""
    layout = load_layout(spark, base_dir, "compact")
    lines = read_table(spark, base_dir, "compact_lines").select(*DELIVERY, "line_no", clean_line("value").alias("_line"))
    wide = F.col("_line").rlike(wide_id_pattern(layout.fields[0].width))
    per_delivery = lines.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(wide).alias("wide_id_lines"),
        F.min(F.when(wide, F.col("line_no"))).alias("first_wide_line_no"),
    )
    return per_delivery.filter(F.col("wide_id_lines") > 0)


COMPACT_ID_OVERFLOW_SQL = (
    "SELECT file_name, received_at, count(*) AS lines, "
    f"count(*) FILTER (WHERE regexp_matches({q.clean('value')}, '^ *[0-9]{{3,}} ')) AS wide_id_lines, "
    f"min(line_no) FILTER (WHERE regexp_matches({q.clean('value')}, '^ *[0-9]{{3,}} ')) AS first_wide_line_no "
    "FROM compact_lines GROUP BY file_name, received_at "
    f"HAVING count(*) FILTER (WHERE regexp_matches({q.clean('value')}, '^ *[0-9]{{3,}} ')) > 0"
)


def state_case_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed states that are not in upper case, with the upper-case form they
    would match and how many lines carry them."""
    parsed = parsed_feed(spark, base_dir).select("state")
    odd = parsed.filter(F.col("state") != F.upper("state"))
    return odd.groupBy("state").agg(F.count(F.lit(1)).alias("lines")).select(
        "state", F.upper("state").alias("upper_state"), "lines"
    )


STATE_CASE_MISMATCH_SQL = (
    f"SELECT state, upper(state) AS upper_state, count(*) AS lines FROM {q.parsed()} "
    "WHERE state <> upper(state) GROUP BY state"
)


def committed_batch_mismatch(spark: SparkSession, base_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Committed batches of earlier COPY loads whose logged row count differs from
    the lines their range covers in the file's first delivery (rows that went
    missing or were counted twice)."""
    log = read_table(spark, base_dir, "load_log")
    copies = log.filter(F.col("method") == F.lit("copy"))
    loads = copies.groupBy("load_id").agg(F.min("file_name").alias("file_name"))
    batches = latest_committed_batches(copies).join(loads, "load_id")
    sized = batches.join(first_delivery_lines(spark, base_dir), "file_name", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    expected = F.greatest(F.least(F.lit(size).cast("bigint"), n - F.col("batch_id") * F.lit(size)), F.lit(0).cast("bigint"))
    out = sized.select("load_id", "file_name", "batch_id", F.col("row_count").alias("logged_rows"), expected.alias("file_rows"))
    return out.filter(~F.col("logged_rows").eqNullSafe(F.col("file_rows")))


COMMITTED_BATCH_MISMATCH_SQL = (
    "WITH b AS (SELECT load_id, batch_id, arg_max(row_count, logged_at) AS rc FROM load_log "
    "WHERE status = 'committed' AND method = 'copy' GROUP BY load_id, batch_id), "
    "l AS (SELECT load_id, min(file_name) AS file_name FROM load_log WHERE method = 'copy' GROUP BY load_id), "
    "n AS (SELECT file_name, arg_min(c, received_at) AS n FROM (SELECT file_name, received_at, count(*) AS c "
    "FROM feed_lines GROUP BY 1, 2) GROUP BY file_name) "
    "SELECT b.load_id, l.file_name, b.batch_id, b.rc AS logged_rows, "
    "greatest(least(20000, coalesce(n.n, 0) - b.batch_id * 20000), 0) AS file_rows "
    "FROM b JOIN l USING (load_id) LEFT JOIN n USING (file_name) "
    "WHERE b.rc IS DISTINCT FROM greatest(least(20000, coalesce(n.n, 0) - b.batch_id * 20000), 0)"
)



def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sender and reason: lines that do not fit the sender's layout, the
    deliveries they come from, and the first such line (smallest file name,
    then line number) as an example to look at. Compact lines must cover 104
    characters (up to the ZIP), standard lines their full read range."""
    parts = []
    for source, table, layout_name, min_chars in [
        ("standard", "feed_lines", "standard", None),
        ("compact", "compact_lines", "compact", 104),
    ]:
        layout = load_layout(spark, base_dir, layout_name)
        lines = read_table(spark, base_dir, table).select(
            *DELIVERY, "line_no", clean_line("value").alias("_line")
        )
        # A generator keeps the filter above it, so that each line is judged once.
        reason = F.inline(F.array(F.struct(misfit_reason(F.col("_line"), layout, min_chars).alias("reason"))))
        judged = lines.select(*DELIVERY, "line_no", reason)
        parts.append(judged.filter(F.col("reason").isNotNull()).withColumn("source", F.lit(source)))
    bad = parts[0].unionByName(parts[1])
    per_delivery = bad.groupBy("source", "reason", *DELIVERY).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("file_name", "line_no")).alias("first")
    )
    return per_delivery.groupBy("source", "reason").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("first").alias("first"),
    ).select("source", "reason", "lines", "deliveries",
             F.col("first.file_name").alias("first_file_name"), F.col("first.line_no").alias("first_line_no"))


QUARANTINE_REPORT_SQL = (
    "WITH bad AS ("
    f"SELECT 'standard' AS source, {q.misfit(q.clean('value'))} AS reason, file_name, received_at, line_no FROM feed_lines "
    f"UNION ALL SELECT 'compact', {q.misfit(q.clean('value'), COMPACT_LAYOUT, 104)}, file_name, received_at, line_no "
    "FROM compact_lines) "
    "SELECT source, reason, count(*) AS lines, count(DISTINCT (file_name, received_at)) AS deliveries, "
    "min({'f': file_name, 'l': line_no}).f AS first_file_name, min({'f': file_name, 'l': line_no}).l AS first_line_no "
    "FROM bad WHERE reason IS NOT NULL GROUP BY source, reason"
)


def name_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard-feed ids delivered under more than one (first_name, last_name):
    how many names, their lines, and when the id was first and last seen. An id
    that changes name is likely reused for a different person. Lines with an
    empty id are skipped."""
    parsed = parsed_feed(spark, base_dir, keep=("received_at",)).filter(F.col("id") != F.lit(""))
    per_name = parsed.groupBy("id", "first_name", "last_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("lo"), F.max("received_at").alias("hi")
    )
    per_id = per_name.groupBy("id").agg(
        F.count(F.lit(1)).alias("names"),
        F.sum("n").alias("lines"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )
    return per_id.filter(F.col("names") > 1)


NAME_CHANGES_SQL = (
    "SELECT id, count(DISTINCT (first_name, last_name)) AS names, count(*) AS lines, "
    f"min(received_at) AS first_seen, max(received_at) AS last_seen FROM {q.parsed()} WHERE id <> '' "
    "GROUP BY id HAVING count(DISTINCT (first_name, last_name)) > 1"
)

def recover_shifted_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of both senders whose id outgrew its field, with the right values.

    The surplus digits pushed every later field to the right, so the line is read
    from as many characters further on.
    """

    def recovered(table: str, source: str) -> DataFrame:
        layout = load_layout(spark, base_dir, source)
        place = [F.lit(source).alias("source"), *DELIVERY, "line_no"]
        lines = read_table(spark, base_dir, table).select(*place, clean_line("value").alias("_line"))
        wide = lines.where(F.col("_line").rlike(f"^[0-9]{{{layout.fields[0].width + 1},}} "))
        wide = wide.withColumn("_id", F.regexp_extract("_line", "^[0-9]+", 0))
        moved = wide.withColumn("_line", F.substr("_line", F.length("_id") - layout.fields[0].width + 1))
        fields = moved.select("source", *DELIVERY, "line_no", "_id", *field_columns(F.col("_line"), layout, True))
        return fields.withColumn("id", F.col("_id")).drop("_id")

    return recovered("feed_lines", "standard").unionByName(recovered("compact_lines", "compact"))


RECOVER_SHIFTED_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, file_name, received_at, line_no, digits AS id, {', '.join(CUSTOMER_FIELDS[1:])} FROM ("
    f"SELECT file_name, received_at, line_no, digits, {q.fields('moved', layout)} FROM ("
    f"SELECT *, substr(line, length(digits) - {layout.fields[0].width} + 1) AS moved FROM ("
    f"SELECT *, regexp_extract(line, '^([0-9]+) ', 1) AS digits FROM (SELECT *, {q.clean('value')} AS line FROM {table})) "
    f"WHERE length(digits) > {layout.fields[0].width}))"
    for source, table, layout in (("standard", "feed_lines", STANDARD_LAYOUT), ("compact", "compact_lines", COMPACT_LAYOUT))
)


def recover_overlong_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records in which a name, address or city outgrew its field, with the right values.

    The line is cut where its spaces allow; only lines that can be cut in exactly one
    way give a row, so those with several readings stay in quarantine. Lines that are
    no longer than the layout never leave the JVM.
    """
    ship_code()
    layout = load_layout(spark, base_dir, "standard")
    texts = (layout.names.index("first_name"), layout.names.index("city") + 1)
    lines = read_table(spark, base_dir, "feed_lines").select(*DELIVERY, "line_no", clean_line("value").alias("_line"))

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [only_reading(line, layout, texts) for line in part.pop("_line")]
            known = [cut is not None for cut in found]
            fields = pd.DataFrame([recovered_values(cut, layout) for cut in found if cut is not None], columns=layout.names)
            yield pd.concat([part[known].reset_index(drop=True), fields], axis=1)

    # A line has no more characters than bytes, which are known without reading it; so most lines go before they are cleaned.
    long = lines.where(F.octet_length("value") > layout.written_chars).where(F.length("_line") > layout.written_chars)
    return long.mapInPandas(read, "file_name string, received_at timestamp, line_no bigint, " + ", ".join(f"`{c}` string" for c in layout.names))


def verify_committed_batches(spark: SparkSession, base_dir: str, block: int = BATCH_SIZE) -> DataFrame:
    """Whether each committed batch of earlier loads still holds the lines it was loaded from.

    Compared are the number of lines in the batch's range of the newest delivery and
    the sum of their CRC-32. Lines and batches meet by file and block of line
    numbers, so a line is only compared with batches near it.
    """
    batches = read_table(spark, base_dir, "batch_checksums")
    lines = read_table(spark, base_dir, "feed_lines").join(batches.select("file_name").distinct(), "file_name", "left_semi")
    newest = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    now = lines.join(newest, DELIVERY, "left_semi").select("file_name", "line_no", "value").distinct()
    now = now.select(
        "file_name",
        "line_no",
        F.floor((F.col("line_no") - 1) / block).alias("_block"),
        F.crc32(F.concat_ws(":", F.col("line_no").cast("string"), "value").cast("binary")).alias("_crc"),
    )
    last = F.col("first_row") + F.greatest(F.col("line_count"), F.lit(1)) - 1
    spread = batches.select(
        "load_id", "batch_id", "file_name", "first_row", "line_count",
        F.explode(F.sequence(F.floor(F.col("first_row") / block), F.floor(last / block))).alias("_block"),
    )
    inside = (F.col("line_no") > F.col("first_row")) & (F.col("line_no") <= F.col("first_row") + F.col("line_count"))
    found = spread.join(now, ["file_name", "_block"]).where(inside)
    sums = found.groupBy("load_id", "batch_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("_crc").alias("_sum"))
    lines_now, checksum = F.coalesce("_n", F.lit(0)), F.coalesce("_sum", F.lit(0))
    return batches.join(sums, ["load_id", "batch_id"], "left").select(
        "load_id",
        "batch_id",
        "file_name",
        lines_now.alias("lines_now"),
        ((lines_now == F.col("line_count")) & (checksum == F.col("checksum"))).alias("unchanged"),
    )


# Jobs of this module that need only a session and the folder of the tables.
JOBS = [
    "id_width_overflow",
    "compact_id_overflow",
    "state_case_mismatch",
    "committed_batch_mismatch",
    "quarantine_report",
    "name_changes",
    "recover_shifted_records",
    "recover_overlong_records",
    "verify_committed_batches",
]
