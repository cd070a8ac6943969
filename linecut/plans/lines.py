"""Jobs over raw feed lines: scanning, slicing, cleaning, measuring and judging.

None of these needs the parsed record: each cuts or tests the raw line with
built-in string functions in one pass, and the reports are aggregates with
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecut import sqltext as q
from linecut.functions.checks import misfit_reason, zip_class
from linecut.functions.text import clean_line, is_blank, slice_chars, strip_ws, utf8_bytes, zero_fill
from linecut.layout import STANDARD
from linecut.operators.profile import space_counts
from linecut.sources.tables import load_layout, read_table

BATCH_SIZE = 20000


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines")


def text_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered lines, one row per line, with one trailing CR and a leading
    byte-order mark removed and everything else kept as is."""
    lines = feed(spark, base_dir)
    return lines.select("file_name", "received_at", "line_no", clean_line("value").alias("line"))


TEXT_SCAN_SQL = f"SELECT file_name, received_at, line_no, {q.clean('value')} AS line FROM feed_lines"


def slice_field(spark: SparkSession, base_dir: str, start: int = 51, end: int = 82) -> DataFrame:
    """Code points ``[start, end)`` of each raw line, as the layout cuts one field."""
    lines = feed(spark, base_dir)
    return lines.select("file_name", "received_at", "line_no", slice_chars("value", start, end).alias("piece"))


SLICE_FIELD_SQL = f"SELECT file_name, received_at, line_no, {q.cut('value', 51, 82)} AS piece FROM feed_lines"


def strip_unicode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw line with leading and trailing Unicode whitespace removed."""
    lines = feed(spark, base_dir)
    return lines.select("file_name", "received_at", "line_no", strip_ws("value").alias("stripped"))


STRIP_UNICODE_SQL = f"SELECT file_name, received_at, line_no, {q.strip('value')} AS stripped FROM feed_lines"


def zero_fill_zips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw ZIP read range of the lines, and its zero-filled form."""
    zf = STANDARD.field("zip_code")
    raw = feed(spark, base_dir).select(strip_ws(slice_chars("value", zf.start, zf.read_end)).alias("raw_zip"))
    return raw.distinct().select("raw_zip", zero_fill("raw_zip", zf.fill_to).alias("filled"))


ZERO_FILL_ZIPS_SQL = (
    f"SELECT raw_zip, {q.zfill('raw_zip', 5)} AS filled "
    f"FROM (SELECT DISTINCT {q.strip(q.cut('value', 110, 115))} AS raw_zip FROM feed_lines)"
)


def record_byte_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's code points and its size on disk: UTF-8 bytes plus the LF."""
    lines = feed(spark, base_dir)
    return lines.select(
        "file_name",
        "received_at",
        "line_no",
        F.char_length("value").cast("bigint").alias("chars"),
        (utf8_bytes("value") + 1).alias("record_bytes"),
    )


RECORD_BYTE_LENGTH_SQL = (
    "SELECT file_name, received_at, line_no, length(value) AS chars, strlen(value) + 1 AS record_bytes FROM feed_lines"
)


def zip_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per class of the ZIP as written (the full written width, stripped)."""
    zf = STANDARD.field("zip_code")
    line = clean_line("value")
    written = strip_ws(slice_chars(line, zf.start, zf.start + zf.width))
    return feed(spark, base_dir).groupBy(zip_class(written).alias("class")).agg(F.count(F.lit(1)).alias("lines"))


ZIP_QUALITY_SQL = (
    "SELECT class, count(*) AS lines FROM (SELECT CASE WHEN z = '' THEN 'blank' "
    "WHEN regexp_full_match(z, '[0-9]{5}') THEN 'five_digits' "
    "WHEN regexp_full_match(z, '[0-9]{5}-[0-9]{4}') THEN 'zip_plus4' "
    "WHEN regexp_full_match(z, '[0-9]{1,4}') THEN 'short_digits' "
    "WHEN regexp_full_match(z, '[+-][0-9]+') THEN 'signed' ELSE 'other' END AS class "
    f"FROM (SELECT {q.strip(q.cut(q.clean('value'), 110, 120))} AS z FROM feed_lines)) GROUP BY class"
)


def column_space_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each position of a standard record, how many non-blank lines hold a space there.

    Counters aggregate partially in every task, so a handful of rows per task are shuffled.
    """
    layout = load_layout(spark, base_dir, "standard")
    width = layout.written_chars
    lines = feed(spark, base_dir).select(clean_line("value").alias("line")).filter(~is_blank("line"))
    counts = space_counts(lines, "line", width)
    return counts.select(
        F.col("position").cast("int").alias("position"),
        F.col("spaces").cast("bigint").alias("lines_with_space"),
        F.try_divide(F.col("spaces"), F.col("lines")).alias("share"),
    )


COLUMN_SPACE_PROFILE_SQL = (
    f"WITH nb AS (SELECT line FROM (SELECT {q.clean('value')} AS line FROM feed_lines) WHERE NOT {q.blank('line')}) "
    "SELECT CAST(r.range AS INTEGER) AS position, "
    "count(*) FILTER (WHERE substr(nb.line, CAST(r.range AS INTEGER) + 1, 1) = ' ') AS lines_with_space, "
    "count(*) FILTER (WHERE substr(nb.line, CAST(r.range AS INTEGER) + 1, 1) = ' ') / (SELECT count(*) FROM nb) AS share "
    "FROM range(120) r, nb GROUP BY r.range"
)


def malformed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line that does not fit the standard layout, with the first reason it fails."""
    layout = load_layout(spark, base_dir, "standard")
    cleaned = feed(spark, base_dir).select("file_name", "received_at", "line_no", clean_line("value").alias("_line"))
    # A generator keeps the filter above it, so that each line is judged once.
    judged = F.inline(F.array(F.struct(misfit_reason(F.col("_line"), layout).alias("reason"))))
    return cleaned.select("file_name", "received_at", "line_no", judged).filter(F.col("reason").isNotNull())


MALFORMED_LINES_SQL = (
    "SELECT file_name, received_at, line_no, reason FROM "
    f"(SELECT file_name, received_at, line_no, {q.misfit(q.clean('value'))} AS reason FROM feed_lines) "
    "WHERE reason IS NOT NULL"
)


def batch_plan(spark: SparkSession, base_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Records in the input and batches of ``size`` needed; an exact multiple adds no empty batch."""
    total = F.count(F.lit(1))
    return feed(spark, base_dir).agg(
        total.alias("total_records"),
        F.lit(size).cast("bigint").alias("batch_size"),
        F.floor((total + F.lit(size - 1)) / F.lit(size)).cast("bigint").alias("num_batches"),
    )


BATCH_PLAN_SQL = (
    "SELECT count(*) AS total_records, CAST(20000 AS BIGINT) AS batch_size, "
    "CAST(ceil(count(*) / 20000) AS BIGINT) AS num_batches FROM feed_lines"
)


def approx_line_length_quantiles(
    spark: SparkSession, base_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Median and upper quantiles of line length in code points, from a mergeable
    quantile sketch: one pass, memory independent of the line count, and a rank
    error of at most n / accuracy."""
    lengths = feed(spark, base_dir).select(F.char_length(clean_line("value")).alias("len"))
    est = lengths.agg(F.percentile_approx("len", list(quantiles), accuracy).alias("est"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("q"), F.col("est").alias("v"))
    return est.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("v").cast("bigint").alias("length_est")
    )


# Jobs of this module that need only a session and the folder of the tables.
JOBS = [
    "text_scan",
    "slice_field",
    "strip_unicode",
    "zero_fill_zips",
    "record_byte_length",
    "zip_quality",
    "column_space_profile",
    "malformed_lines",
    "batch_plan",
    "approx_line_length_quantiles",
]
