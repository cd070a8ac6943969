"""Per-delivery reports: sizes, profiles, arrival lags, redeliveries, repeats and layouts.

A delivery is one landing of one file: a (file_name, received_at) group of
feed lines. Every report here aggregates lines per delivery with map-side
partial aggregation first, so a delivery holding a large share of all lines
becomes one partial row per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecut import sqltext as q
from linecut.functions.checks import shape_ok
from linecut.functions.text import BYTE_ORDER_MARK, clean_line, drop_trailing_cr, is_blank, utf8_bytes
from linecut.layout import COMPACT, STANDARD
from linecut.sources.tables import read_table

DELIVERY = ["file_name", "received_at"]
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def extract_date(file_name: Column) -> Column:
    """The YYYYMMDD after the first underscore of a delivered file name, as a date
    (NULL when it is not a valid date)."""
    digits = F.regexp_extract(file_name, r"^[^_]*_([0-9]{8})", 1)
    return F.to_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd")))


def input_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and on-disk size of every delivery: UTF-8 bytes of each line plus its LF."""
    lines = read_table(spark, base_dir, "feed_lines")
    sized = lines.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(utf8_bytes("value") + 1).cast("bigint").alias("bytes")
    )
    return sized.select(*DELIVERY, "lines", "bytes", (F.col("bytes") / F.lit(1048576.0)).alias("mib"))


INPUT_SIZE_SQL = (
    "SELECT file_name, received_at, count(*) AS lines, CAST(sum(strlen(value) + 1) AS BIGINT) AS bytes, "
    "sum(strlen(value) + 1) / 1048576.0 AS mib FROM feed_lines GROUP BY file_name, received_at"
)


def file_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery: lines, blank lines, widest line, CRLF endings, byte-order mark, non-ASCII lines."""
    lines = read_table(spark, base_dir, "feed_lines")
    no_cr = drop_trailing_cr("value")
    no_bom = F.when(no_cr.startswith(BYTE_ORDER_MARK), F.substring(no_cr, F.lit(2), F.char_length(no_cr))).otherwise(
        no_cr
    )
    return lines.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(no_cr)).alias("blank"),
        F.max(F.char_length(no_cr)).cast("bigint").alias("max_chars"),
        F.bool_or(F.col("value").endswith("\r")).alias("crlf"),
        F.bool_or((F.col("line_no") == 1) & F.col("value").startswith(BYTE_ORDER_MARK)).alias("bom"),
        F.count_if(no_bom.rlike("[^\\x00-\\x7F]")).alias("non_ascii"),
    )


def _no_cr_sql(v: str) -> str:
    return f"(CASE WHEN suffix({v}, chr(13)) THEN substr({v}, 1, length({v}) - 1) ELSE {v} END)"


FILE_PROFILE_SQL = (
    "SELECT file_name, received_at, count(*) AS lines, "
    f"count(*) FILTER (WHERE {q.blank(_no_cr_sql('value'))}) AS blank, "
    f"CAST(max(length({_no_cr_sql('value')})) AS BIGINT) AS max_chars, "
    "bool_or(suffix(value, chr(13))) AS crlf, "
    "coalesce(bool_or(line_no = 1 AND prefix(value, chr(65279))), false) AS bom, "
    f"count(*) FILTER (WHERE regexp_matches({q.clean('value')}, '[^\\x00-\\x7F]')) AS non_ascii "
    "FROM feed_lines GROUP BY file_name, received_at"
)


def daily_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries and lines landed per UTC calendar day."""
    lines = read_table(spark, base_dir, "feed_lines")
    per_delivery = lines.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("n"))
    return per_delivery.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("n").alias("lines")
    )


DAILY_LINE_COUNTS_SQL = (
    "SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT (file_name, received_at)) AS deliveries, "
    "count(*) AS lines FROM feed_lines GROUP BY 1"
)


def late_files(spark: SparkSession, base_dir: str, max_lag_hours: float = 48.0) -> DataFrame:
    """Deliveries that landed more than ``max_lag_hours`` after their extract date (midnight UTC)."""
    lines = read_table(spark, base_dir, "feed_lines")
    per_delivery = lines.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("lines"))
    dated = per_delivery.withColumn("extract_date", extract_date(F.col("file_name")))
    lag = (F.unix_micros("received_at") - F.unix_date("extract_date").cast("bigint") * F.lit(MICROS_PER_DAY)) / F.lit(
        float(MICROS_PER_HOUR)
    )
    return dated.select(*DELIVERY, "extract_date", lag.alias("lag_hours"), "lines").filter(
        F.col("lag_hours") > F.lit(max_lag_hours)
    )


LATE_FILES_SQL = (
    "SELECT file_name, received_at, extract_date, lag_hours, lines FROM ("
    "SELECT file_name, received_at, strptime(regexp_extract(file_name, '^[^_]*_([0-9]{8})', 1), '%Y%m%d')::DATE AS extract_date, "
    "(epoch_us(received_at) - epoch_us(CAST(strptime(regexp_extract(file_name, '^[^_]*_([0-9]{8})', 1), '%Y%m%d') AS TIMESTAMP))) / 3600e6 AS lag_hours, "
    "count(*) AS lines FROM feed_lines GROUP BY file_name, received_at) WHERE lag_hours > 48"
)


def exact_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows that occur more than once with every column equal, and how often.

    Copies collapse in the map-side partial aggregate, so even a row repeated
    millions of times costs one shuffled row per task.
    """
    lines = read_table(spark, base_dir, "feed_lines")
    cols = ["file_name", "line_no", "value", "received_at"]
    return lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


EXACT_DUPLICATE_LINES_SQL = (
    "SELECT file_name, line_no, value, received_at, count(*) AS copies FROM feed_lines "
    "GROUP BY file_name, line_no, value, received_at HAVING count(*) > 1"
)


def redelivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files delivered more than once, and whether every delivery carries the
    same set of distinct (line_no, value) pairs.

    A pair is present in every delivery exactly when the number of deliveries
    holding it equals the file's delivery count, so the test is a minimum over
    pairs: no join of deliveries against each other, and no group of lines is
    ever gathered in one place.
    """
    lines = read_table(spark, base_dir, "feed_lines")
    per_delivery = lines.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("n"))
    per_file = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    repeated = per_file.filter(F.col("deliveries") >= 2)
    # Lines of files that came once drop out before the comparison.
    again = lines.join(repeated.select("file_name"), "file_name", "left_semi")
    held = again.select("file_name", "received_at", "line_no", "value").distinct()
    coverage = held.groupBy("file_name", "line_no", "value").agg(F.count(F.lit(1)).alias("held_by"))
    per_file_cover = coverage.groupBy("file_name").agg(F.min("held_by").alias("min_held_by"))
    return repeated.join(per_file_cover, "file_name").select(
        "file_name",
        "deliveries",
        "first_received",
        "last_received",
        (F.col("min_held_by") == F.col("deliveries")).alias("same_content"),
    )


REDELIVERED_FILES_SQL = (
    "WITH held AS (SELECT DISTINCT file_name, received_at, line_no, value FROM feed_lines), "
    "d AS (SELECT file_name, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received, "
    "max(received_at) AS last_received FROM feed_lines GROUP BY file_name HAVING count(DISTINCT received_at) >= 2), "
    "sig AS (SELECT file_name, received_at, list(line_no::VARCHAR || chr(1) || value ORDER BY line_no, value) AS s "
    "FROM held GROUP BY file_name, received_at) "
    "SELECT d.file_name, deliveries, first_received, last_received, count(DISTINCT sig.s) = 1 AS same_content "
    "FROM d JOIN sig USING (file_name) GROUP BY d.file_name, deliveries, first_received, last_received"
)


def detect_file_layout(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    """For each delivery of either sender, the share of non-blank lines shaped
    like each layout, and the layout the delivery follows."""
    both = read_table(spark, base_dir, "feed_lines").select(*DELIVERY, "value").unionByName(
        read_table(spark, base_dir, "compact_lines").select(*DELIVERY, "value")
    )
    line = clean_line("value")
    nonblank = ~is_blank(line)
    shares = both.groupBy(*DELIVERY).agg(
        F.count_if(nonblank).alias("n"),
        F.count_if(nonblank & shape_ok(line, STANDARD, 115)).alias("std"),
        F.count_if(nonblank & shape_ok(line, COMPACT, 104)).alias("cmp"),
    )
    std_share = F.coalesce(F.try_divide(F.col("std"), F.col("n")), F.lit(0.0))
    cmp_share = F.coalesce(F.try_divide(F.col("cmp"), F.col("n")), F.lit(0.0))
    with_shares = shares.select(*DELIVERY, std_share.alias("std_share"), cmp_share.alias("cmp_share"))
    layout = (
        F.when((F.col("std_share") >= threshold) & (F.col("std_share") >= F.col("cmp_share")), F.lit("standard"))
        .when(F.col("cmp_share") >= threshold, F.lit("compact"))
        .otherwise(F.lit("unknown"))
    )
    return with_shares.withColumn("layout", layout)


def _shape_sql(line: str, positions: list[int], min_chars: int) -> str:
    seps = " AND ".join(f"substr({line}, {p + 1}, 1) = ' '" for p in positions)
    return f"(length({line}) >= {min_chars} AND {seps})"


DETECT_FILE_LAYOUT_SQL = (
    "WITH l AS (SELECT file_name, received_at, line FROM (SELECT file_name, received_at, "
    f"{q.clean('value')} AS line FROM (SELECT file_name, received_at, value FROM feed_lines UNION ALL "
    "SELECT file_name, received_at, value FROM compact_lines))), "
    "s AS (SELECT file_name, received_at, "
    f"coalesce(count(*) FILTER (WHERE NOT {q.blank('line')} AND {_shape_sql('line', STANDARD.separator_positions, 115)}) "
    f"/ nullif(count(*) FILTER (WHERE NOT {q.blank('line')}), 0), 0.0) AS std_share, "
    f"coalesce(count(*) FILTER (WHERE NOT {q.blank('line')} AND {_shape_sql('line', COMPACT.separator_positions, 104)}) "
    f"/ nullif(count(*) FILTER (WHERE NOT {q.blank('line')}), 0), 0.0) AS cmp_share "
    "FROM l GROUP BY file_name, received_at) "
    "SELECT file_name, received_at, std_share, cmp_share, CASE WHEN std_share >= 0.9 AND std_share >= cmp_share "
    "THEN 'standard' WHEN cmp_share >= 0.9 THEN 'compact' ELSE 'unknown' END AS layout FROM s"
)


# Jobs of this module that need only a session and the folder of the tables.
JOBS = [
    "input_size",
    "file_profile",
    "daily_line_counts",
    "late_files",
    "exact_duplicate_lines",
    "redelivered_files",
    "detect_file_layout",
]
