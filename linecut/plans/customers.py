"""Jobs over parsed customer records: the counts, projections, views and
redistributions of the fixed-width customer feed.

Every job reads the raw feed lines and parses them with the layout from the
layout table, so the same code serves any layout. Parsing is a projection, so a
job that needs one field (a count by state) only ever computes that field.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecut import sqltext as q
from linecut.functions.text import digits_only
from linecut.layout import COMPACT
from linecut.session import new_run_dir
from linecut.sources.fixed_width import parse_lines
from linecut.sources.tables import load_layout, read_table

CUSTOMER_FIELDS = ["id", "first_name", "last_name", "address", "city", "state", "zip_code"]


def parsed_feed(
    spark: SparkSession, base_dir: str, fill: bool = True, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every feed line, repeats included, parsed by the standard layout."""
    layout = load_layout(spark, base_dir, "standard")
    return parse_lines(read_table(spark, base_dir, "feed_lines"), layout, fill=fill, keep=keep)


def parsed_compact(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line of the second sender's compact-layout files, parsed as it stands."""
    layout = load_layout(spark, base_dir, "compact")
    return parse_lines(read_table(spark, base_dir, "compact_lines"), layout, keep=keep)


# --- Scans -----------------------------------------------------------------


def fixed_width_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven customer fields of every feed line, ZIP zero-filled to five."""
    return parsed_feed(spark, base_dir)


FIXED_WIDTH_SCAN_SQL = f"SELECT {', '.join(CUSTOMER_FIELDS)} FROM {q.parsed()}"


def fixed_width_parse_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven customer fields with the ZIP left exactly as found (bulk-load variant)."""
    return parsed_feed(spark, base_dir, fill=False)


FIXED_WIDTH_PARSE_RAW_SQL = f"SELECT {', '.join(CUSTOMER_FIELDS)} FROM {q.parsed(fill=False)}"


def compact_layout_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compact-layout files parsed into the customer fields, with file and line number."""
    return parsed_compact(spark, base_dir, keep=("file_name", "line_no"))


COMPACT_LAYOUT_SCAN_SQL = (
    f"SELECT file_name, line_no, {', '.join(CUSTOMER_FIELDS)} FROM {q.parsed('compact_lines', COMPACT)}"
)


def feeds_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both senders' lines in one customer table, each parsed by its own layout and tagged."""
    keep = ("file_name", "line_no")
    standard = parsed_feed(spark, base_dir, keep=keep).select(F.lit("standard").alias("source"), "*")
    compact = parsed_compact(spark, base_dir, keep=keep).select(F.lit("compact").alias("source"), "*")
    return standard.unionByName(compact)


FEEDS_UNION_SQL = (
    f"SELECT 'standard' AS source, file_name, line_no, {', '.join(CUSTOMER_FIELDS)} FROM {q.parsed()} "
    f"UNION ALL SELECT 'compact' AS source, file_name, line_no, {', '.join(CUSTOMER_FIELDS)} "
    f"FROM {q.parsed('compact_lines', COMPACT)}"
)


# --- Filters, projections and counts ---------------------------------------


def count_state_customers(spark: SparkSession, base_dir: str, state: str = "NY") -> DataFrame:
    """How many feed lines parse to the given state (case-sensitive); 0 when none.

    Only the state field is cut from each line; the count is a partial
    aggregate per task and a one-row final aggregate.
    """
    parsed = parsed_feed(spark, base_dir)
    return parsed.filter(F.col("state") == F.lit(state)).agg(F.count(F.lit(1)).alias("ny_count"))


COUNT_STATE_CUSTOMERS_SQL = f"SELECT count(*) AS ny_count FROM {q.parsed()} WHERE state = 'NY'"


def filter_equals(spark: SparkSession, base_dir: str, field: str = "state", value: str = "NY") -> DataFrame:
    """Parsed records whose field equals a value exactly, repeats kept."""
    return parsed_feed(spark, base_dir).filter(F.col(field) == F.lit(value))


FILTER_EQUALS_SQL = f"SELECT {', '.join(CUSTOMER_FIELDS)} FROM {q.parsed()} WHERE state = 'NY'"


def filtered_count(
    spark: SparkSession, base_dir: str, field: str = "city", value: str = "Port Alder"
) -> DataFrame:
    """Count of parsed records whose field equals a value exactly; 0 when none."""
    parsed = parsed_feed(spark, base_dir)
    return parsed.filter(F.col(field) == F.lit(value)).agg(F.count(F.lit(1)).alias("matches"))


FILTERED_COUNT_SQL = f"SELECT count(*) AS matches FROM {q.parsed()} WHERE city = 'Port Alder'"


def select_columns(
    spark: SparkSession, base_dir: str, fields: tuple[str, ...] = ("first_name", "state")
) -> DataFrame:
    """Parsed records projected onto a subset of fields, one row per line."""
    return parsed_feed(spark, base_dir).select(*fields)


SELECT_COLUMNS_SQL = f"SELECT first_name, state FROM {q.parsed()}"


def record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records of the input, blank, header, malformed and repeated lines included."""
    return read_table(spark, base_dir, "feed_lines").agg(F.count(F.lit(1)).alias("records"))


RECORD_COUNT_SQL = "SELECT count(*) AS records FROM feed_lines"


def preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """A handful of parsed records for a quick look; which lines is not fixed."""
    return parsed_feed(spark, base_dir).limit(n)


def typed_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed id and ZIP with numeric versions where they are numbers, NULL otherwise.

    The digit checks guard the casts, so a malformed value gives NULL instead
    of failing the job under ANSI mode.
    """
    parsed = parsed_feed(spark, base_dir)
    return parsed.select(
        "id",
        F.when(digits_only("id", 1, 18), F.col("id").try_cast("bigint")).alias("id_num"),
        "zip_code",
        F.when(digits_only("zip_code", 5, 5), F.col("zip_code").try_cast("int")).alias("zip_num"),
    )


TYPED_CUSTOMERS_SQL = (
    "SELECT id, CASE WHEN regexp_full_match(id, '[0-9]{1,18}') THEN CAST(id AS BIGINT) END AS id_num, "
    "zip_code, CASE WHEN regexp_full_match(zip_code, '[0-9]{5}') THEN CAST(zip_code AS INTEGER) END AS zip_num "
    f"FROM {q.parsed()}"
)


# --- SQL over a named view ---------------------------------------------------


def register_customer_view(parsed: DataFrame, name: str = "customer_data") -> str:
    """Expose parsed records to SQL users; replaces any earlier view of that name."""
    parsed.createOrReplaceTempView(name)
    return name


def sql_filtered_count(spark: SparkSession, base_dir: str, state: str = "CA") -> DataFrame:
    """Customers in a state counted by SQL over the view, the state passed as a bound parameter.

    The value is bound, never spliced into the text, so quotes in it are matched literally.
    """
    register_customer_view(parsed_feed(spark, base_dir))
    return spark.sql(
        "SELECT count(*) AS state_count FROM customer_data WHERE state = :state",
        args={"state": state},
    )


SQL_FILTERED_COUNT_SQL = f"SELECT count(*) AS state_count FROM {q.parsed()} WHERE state = 'CA'"


def register_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the parsed records as view customer_data and count its rows with SQL."""
    register_customer_view(parsed_feed(spark, base_dir))
    return spark.sql("SELECT count(*) AS view_rows FROM customer_data")


REGISTER_VIEW_SQL = "SELECT count(*) AS view_rows FROM feed_lines"


def describe_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field names, order and types of parsed records, taken from the layout."""
    schema = parsed_feed(spark, base_dir).schema
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string, nullable boolean")


DESCRIBE_SCHEMA_SQL = (
    "SELECT DISTINCT CAST(field_no AS INTEGER) AS position, field AS col_name, 'string' AS data_type, "
    "true AS nullable FROM layout_fields WHERE layout = 'standard'"
)


def customer_view_session(spark: SparkSession, base_dir: str, state: str = "NY") -> DataFrame:
    """Compact-layout files: show their schema and five rows, register them as
    customer_data and count the customers of a state with SQL."""
    parsed = parsed_compact(spark, base_dir)
    parsed.printSchema()
    parsed.show(5, truncate=False)
    register_customer_view(parsed)
    return spark.sql(
        "SELECT count(*) AS ny_count FROM customer_data WHERE state = :state", args={"state": state}
    )


CUSTOMER_VIEW_SESSION_SQL = (
    f"SELECT count(*) AS ny_count FROM {q.parsed('compact_lines', COMPACT)} WHERE state = 'NY'"
)


# --- Caching and distribution ------------------------------------------------


def persist_reuse(spark: SparkSession, base_dir: str, state: str = "NY") -> DataFrame:
    """Parse once, keep the parsed rows in memory (spilling to disk), and answer
    the total and the state count from the kept copy.

    The first count fills the cache; the second reads it. The cache is released
    before returning the one-row answer.
    """
    kept = parsed_feed(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = kept.count()
        in_state = kept.filter(F.col("state") == F.lit(state)).count()
    finally:
        kept.unpersist()
    return spark.createDataFrame([(total, in_state)], "total_records bigint, ny_count bigint")


PERSIST_REUSE_SQL = (
    f"SELECT count(*) AS total_records, count(*) FILTER (WHERE state = 'NY') AS ny_count FROM {q.parsed()}"
)


def partition_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many partitions the parsed records occupy, with their row count."""
    parsed = parsed_feed(spark, base_dir)
    parts = parsed.rdd.getNumPartitions()
    return parsed.agg(F.lit(parts).cast("int").alias("partitions"), F.count(F.lit(1)).alias("rows"))


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows of each non-empty partition of ``df`` as it stands, with a ``checksum`` over all columns of its rows."""
    part = F.spark_partition_id().alias("partition")
    rows = df.select(part, F.xxhash64(*df.columns).alias("_row"))
    return rows.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"), F.bit_xor("_row").alias("checksum"))


def even_partitions(spark: SparkSession, base_dir: str, n: int = 16) -> DataFrame:
    """The parsed records spread round-robin over ``n`` partitions: what each of them then holds."""
    out = f"{new_run_dir(spark, 'even-partitions')}/sizes"
    partition_sizes(parsed_feed(spark, base_dir).repartition(n)).write.parquet(out)
    held = spark.read.parquet(out)
    return spark.range(n).select(F.col("id").cast("int").alias("partition")).join(held, "partition", "full").na.fill(0, ["rows"])


def repartition_even(spark: SparkSession, base_dir: str, n: int = 16) -> DataFrame:
    """Spread parsed records evenly over ``n`` partitions, and count the rows and partitions that come out."""
    return even_partitions(spark, base_dir, n).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).cast("int").alias("partitions"))


REPARTITION_EVEN_SQL = "SELECT count(*) AS rows, CAST(16 AS INTEGER) AS partitions FROM feed_lines"


def repartition_by_key(spark: SparkSession, base_dir: str, n: int = 32) -> DataFrame:
    """Hash-distribute parsed records by (state, city) into ``n`` partitions and
    show, per pair, its rows and how many partitions hold them (always 1).

    The grouping reuses the hash partitioning, so no second shuffle happens.
    One hot pair lands in one partition by design: that is what lets one
    writer own all rows of a pair.
    """
    spread = parsed_feed(spark, base_dir).repartition(n, "state", "city")
    tagged = spread.select("state", "city", F.spark_partition_id().alias("part"))
    return tagged.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("part").cast("int").alias("partitions")
    )


REPARTITION_BY_KEY_SQL = (
    f"SELECT state, city, count(*) AS rows, CAST(1 AS INTEGER) AS partitions FROM {q.parsed()} GROUP BY state, city"
)


# --- Per-state and per-pair profiles ----------------------------------------


def state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and distinct ids per parsed state ('' and case kept).

    Aggregating by (state, id) first collapses repeated ids on the map side;
    the second aggregate then sees one row per distinct id, so a hot state is
    spread over the shuffle by id rather than landing in one task.
    """
    parsed = parsed_feed(spark, base_dir)
    per_id = parsed.groupBy("state", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("state").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("customers")
    )


STATE_COUNTS_SQL = f"SELECT state, count(*) AS lines, count(DISTINCT id) AS customers FROM {q.parsed()} GROUP BY state"


def rank_by_count(counts: DataFrame, count_col: str) -> DataFrame:
    """Add ``share`` (count / total) and ``rank`` (1 + keys with a larger count).

    Ranking works on the histogram of count values rather than on the keys: a
    table of N rows has at most sqrt(2N) distinct count values, so that small
    table is ranked in one task and broadcast back, however many keys exist.
    """
    hist = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("_keys"))
    larger_first = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    hist = hist.select(
        count_col,
        (F.coalesce(F.sum("_keys").over(larger_first), F.lit(0)) + 1).cast("bigint").alias("rank"),
        F.sum(F.col(count_col) * F.col("_keys")).over(whole).alias("_total"),
    )
    joined = counts.join(F.broadcast(hist), count_col)
    return joined.withColumn("share", F.col(count_col) / F.col("_total")).drop("_total")


def state_city_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per (state, city), their share of all lines and their rank, to expose hot keys."""
    pairs = parsed_feed(spark, base_dir).groupBy("state", "city").agg(F.count(F.lit(1)).alias("lines"))
    return rank_by_count(pairs, "lines").select("state", "city", "lines", "share", "rank")


STATE_CITY_SKEW_SQL = (
    "SELECT state, city, lines, lines / sum(lines) OVER () AS share, "
    "rank() OVER (ORDER BY lines DESC) AS rank "
    f"FROM (SELECT state, city, count(*) AS lines FROM {q.parsed()} GROUP BY state, city)"
)


# --- Estimates for very large inputs ------------------------------------------


def approx_distinct_customers_by_state(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ids per parsed state from a HyperLogLog++ sketch per
    state: fixed memory per state and task, whatever the number of ids."""
    parsed = parsed_feed(spark, base_dir)
    return parsed.groupBy("state").agg(F.approx_count_distinct("id", rsd).cast("double").alias("customers_est"))


def approx_top_cities(spark: SparkSession, base_dir: str, report_share: float = 0.0075, tracked: int = 8192) -> DataFrame:
    """The heaviest (state, city) pairs in one pass with a bounded sketch per task.

    The sketch errs by less than 0.05% of the lines, so reporting estimates from
    0.75% keeps every pair above 1% and none below 0.5%. The length of the state in
    front of each item keeps two pairs from ever reading the same.
    """
    item = F.concat(F.char_length("state").cast("string"), F.lit(":"), "state", "city")
    most = int(1 / report_share) + 1
    found = parsed_feed(spark, base_dir).agg(F.count(F.lit(1)).alias("n"), F.call_function("approx_top_k", item, F.lit(most), F.lit(tracked)).alias("top"))
    pairs = found.select("n", F.inline("top")).where(F.col("count") >= report_share * F.col("n"))
    rest = F.substring_index("item", ":", 1)
    text = F.substring(F.col("item"), F.char_length(rest) + 2, F.char_length("item"))
    return pairs.select(
        F.substring(text, F.lit(1), rest.cast("int")).alias("state"),
        F.substring(text, rest.cast("int") + 1, F.char_length("item")).alias("city"),
        F.col("count").cast("double").alias("lines_est"),
    )


# Jobs of this module that need only a session and the folder of the tables.
JOBS = [
    "fixed_width_scan",
    "fixed_width_parse_raw",
    "compact_layout_scan",
    "feeds_union",
    "count_state_customers",
    "filter_equals",
    "filtered_count",
    "select_columns",
    "record_count",
    "preview",
    "typed_customers",
    "sql_filtered_count",
    "register_view",
    "describe_schema",
    "customer_view_session",
    "persist_reuse",
    "partition_count",
    "repartition_even",
    "repartition_by_key",
    "state_counts",
    "state_city_skew",
    "approx_distinct_customers_by_state",
    "approx_top_cities",
]
