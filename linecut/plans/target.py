"""Jobs over the relational target and the log of earlier loads.

The target ``customer_data`` only ever had rows appended, so it holds repeats
and several versions per id. These jobs find them, reconcile the target with
the feed, compute what a rerun-safe load or an upsert would write, and audit
earlier loads from their batch log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecut import sqltext as q
from linecut.functions.text import join_fields, left_justify, right_justify, zero_fill
from linecut.operators.latest import latest_per_key
from linecut.plans.customers import CUSTOMER_FIELDS, parsed_feed
from linecut.sources.tables import read_table

DETAIL_FIELDS = CUSTOMER_FIELDS[1:]
BATCH_SIZE = 20000


def target(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "target_rows")


# --- Formatting single fields -------------------------------------------------


def right_justify_ids(spark: SparkSession, base_dir: str, width: int = 8) -> DataFrame:
    """Every distinct target id and its right-justified form (spaces in front, never truncated)."""
    ids = target(spark, base_dir).select("id").distinct()
    return ids.select("id", right_justify("id", width).alias("padded"))


RIGHT_JUSTIFY_IDS_SQL = (
    "SELECT id, CASE WHEN length(id) >= 8 THEN id ELSE lpad(id, 8, ' ') END AS padded "
    "FROM (SELECT DISTINCT id FROM target_rows)"
)


def left_justify_addresses(spark: SparkSession, base_dir: str, width: int = 30) -> DataFrame:
    """Every distinct target address (NULL included) and its left-justified form; NULL pads as ''."""
    addresses = target(spark, base_dir).select("address").distinct()
    return addresses.select("address", left_justify(F.coalesce(F.col("address"), F.lit("")), width).alias("padded"))


LEFT_JUSTIFY_ADDRESSES_SQL = (
    "SELECT address, CASE WHEN length(coalesce(address, '')) >= 30 THEN address "
    "ELSE rpad(coalesce(address, ''), 30, ' ') END AS padded FROM (SELECT DISTINCT address FROM target_rows)"
)


def join_target_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven fields of each target row joined by single spaces, NULL kept as ''."""
    return target(spark, base_dir).select("load_id", join_fields(CUSTOMER_FIELDS).alias("joined"))


JOIN_TARGET_FIELDS_SQL = (
    "SELECT load_id, concat_ws(' ', "
    + ", ".join(f"coalesce({c}, '')" for c in CUSTOMER_FIELDS)
    + ") AS joined FROM target_rows"
)


# --- Repeats and versions -------------------------------------------------------


def target_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids the target holds more than once: copies, distinct versions, and exact repeats.

    Grouping by all seven fields first treats NULL as equal to NULL and distinct
    from ''; within one id, distinct seven-field rows are its versions.
    """
    rows = target(spark, base_dir)
    per_version = rows.groupBy(*CUSTOMER_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy("id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_id.filter(F.col("copies") > 1).select(
        "id", "copies", "versions", (F.col("copies") - F.col("versions")).alias("exact_repeats")
    )


TARGET_DUPLICATES_SQL = (
    "SELECT id, count(*) AS copies, count(DISTINCT (first_name, last_name, address, city, state, zip_code)) AS versions, "
    "count(*) - count(DISTINCT (first_name, last_name, address, city, state, zip_code)) AS exact_repeats "
    "FROM target_rows GROUP BY id HAVING count(*) > 1"
)


def customer_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed customers whose details changed between lines: lines, versions, first and last seen."""
    parsed = parsed_feed(spark, base_dir, keep=("received_at",)).filter(F.col("id") != F.lit(""))
    per_version = parsed.groupBy("id", *DETAIL_FIELDS).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("lo"), F.max("received_at").alias("hi")
    )
    per_id = per_version.groupBy("id").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )
    return per_id.filter(F.col("versions") >= 2)


CUSTOMER_VERSIONS_SQL = (
    "SELECT id, count(*) AS lines, count(DISTINCT (first_name, last_name, address, city, state, zip_code)) AS versions, "
    f"min(received_at) AS first_seen, max(received_at) AS last_seen FROM {q.parsed()} WHERE id <> '' "
    "GROUP BY id HAVING count(DISTINCT (first_name, last_name, address, city, state, zip_code)) >= 2"
)


def latest_feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently delivered record of every parsed id: greatest received_at,
    then file_name, then line_no. Lines with an empty id are skipped."""
    parsed = parsed_feed(spark, base_dir, keep=("file_name", "line_no", "received_at"))
    parsed = parsed.filter(F.col("id") != F.lit(""))
    return latest_per_key(
        parsed, ["id"], ["received_at", "file_name", "line_no"], [*DETAIL_FIELDS, "file_name", "received_at"]
    )


LATEST_FEED_RECORDS_SQL = (
    f"SELECT {', '.join(CUSTOMER_FIELDS)}, file_name, received_at FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn "
    f"FROM {q.parsed()} WHERE id <> '') WHERE rn = 1"
)


# --- Feed against target --------------------------------------------------------


def reconcile_feed_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids (leading zeros removed) that only the feed has, or only the target has.

    Both sides are tagged and unioned, then grouped once by id: one shuffle, no join.
    """
    norm = F.regexp_replace(F.col("id"), "^0+", "")
    feed_ids = parsed_feed(spark, base_dir).select(norm.alias("id"), F.lit(1).alias("f"), F.lit(0).alias("t"))
    target_ids = target(spark, base_dir).select(norm.alias("id"), F.lit(0).alias("f"), F.lit(1).alias("t"))
    sides = feed_ids.unionByName(target_ids).filter(F.col("id") != F.lit(""))
    flags = sides.groupBy("id").agg(F.max("f").alias("f"), F.max("t").alias("t"))
    return flags.filter(F.col("f") != F.col("t")).select(
        "id", F.when(F.col("f") == 1, F.lit("feed_only")).otherwise(F.lit("target_only")).alias("side")
    )


RECONCILE_FEED_TARGET_SQL = (
    f"WITH f AS (SELECT DISTINCT regexp_replace(id, '^0+', '') AS id FROM {q.parsed()}), "
    "t AS (SELECT DISTINCT regexp_replace(id, '^0+', '') AS id FROM target_rows) "
    "SELECT id, 'feed_only' AS side FROM f WHERE id <> '' AND id NOT IN (SELECT id FROM t) "
    "UNION ALL SELECT id, 'target_only' AS side FROM t WHERE id <> '' AND id NOT IN (SELECT id FROM f)"
)


def new_records(feed_records: DataFrame, known_rows: DataFrame) -> DataFrame:
    """Distinct feed records (non-empty id) equal to no known row on all seven
    fields, NULL equal to NULL.

    Both sides are made distinct before the anti join, so neither carries a
    hot repeated record into the join.
    """
    fresh = feed_records.select(*CUSTOMER_FIELDS).filter(F.col("id") != F.lit("")).distinct()
    known = known_rows.select(*CUSTOMER_FIELDS).distinct()
    cond = [fresh[c].eqNullSafe(known[c]) for c in CUSTOMER_FIELDS]
    return fresh.join(known, cond, "left_anti")


def new_feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed feed records the target does not hold yet: what a rerun-safe load appends."""
    return new_records(parsed_feed(spark, base_dir), target(spark, base_dir))


NEW_FEED_RECORDS_SQL = (
    f"SELECT DISTINCT {', '.join(CUSTOMER_FIELDS)} FROM {q.parsed()} p WHERE id <> '' AND NOT EXISTS "
    "(SELECT 1 FROM target_rows t WHERE "
    + " AND ".join(f"t.{c} IS NOT DISTINCT FROM p.{c}" for c in CUSTOMER_FIELDS)
    + ")"
)


def merged_customers(feed_records: DataFrame, target_rows: DataFrame) -> DataFrame:
    """One current row per id: the latest feed record when the id is in the feed,
    else the target row with the greatest loaded_at (ties: smallest load_id).

    ``feed_records`` needs the seven fields plus received_at, file_name and
    line_no; ``target_rows`` the seven fields plus loaded_at and load_id. Both
    are tagged with a priority and an ordering and reduced with one
    ``max(struct)`` per id, which aggregates partially before the shuffle.
    """
    order = ["_prio", "_ts", "_tie1", "_tie2"]
    feed_side = feed_records.select(
        *CUSTOMER_FIELDS,
        F.lit(1).alias("_prio"),
        F.col("received_at").alias("_ts"),
        F.col("file_name").alias("_tie1"),
        F.col("line_no").cast("bigint").alias("_tie2"),
    )
    target_side = target_rows.select(
        *CUSTOMER_FIELDS,
        F.lit(0).alias("_prio"),
        F.col("loaded_at").alias("_ts"),
        F.lit("").alias("_tie1"),
        (-F.col("load_id")).cast("bigint").alias("_tie2"),
    )
    both = feed_side.unionByName(target_side)
    return latest_per_key(both, ["id"], order, DETAIL_FIELDS)


def upsert_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target after merging the latest delivered record of each id: one row per id."""
    parsed = parsed_feed(spark, base_dir, keep=("file_name", "line_no", "received_at"))
    parsed = parsed.filter(F.col("id") != F.lit(""))
    return merged_customers(parsed, target(spark, base_dir))


UPSERT_TARGET_SQL = (
    f"WITH f AS (SELECT {', '.join(CUSTOMER_FIELDS)} FROM (SELECT *, row_number() OVER (PARTITION BY id "
    f"ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn FROM {q.parsed()} WHERE id <> '') WHERE rn = 1), "
    f"t AS (SELECT {', '.join(CUSTOMER_FIELDS)} FROM (SELECT *, row_number() OVER (PARTITION BY id "
    "ORDER BY loaded_at DESC, load_id ASC) AS rn FROM target_rows) WHERE rn = 1) "
    "SELECT * FROM f UNION ALL SELECT * FROM t WHERE id NOT IN (SELECT id FROM f)"
)


def distinct_records(target_rows: DataFrame) -> DataFrame:
    """One row per customer record, with ``first_loaded``, ``copies`` and the ``load_id`` that first brought it.

    ZIPs are zero-filled before the comparison, as only one of the load paths fills them.
    """
    filled = target_rows.withColumn("zip_code", zero_fill("zip_code", 5))
    return filled.groupBy(*CUSTOMER_FIELDS).agg(
        F.min("loaded_at").alias("first_loaded"), F.count(F.lit(1)).alias("copies"), F.min_by("load_id", F.struct("loaded_at", "load_id")).alias("load_id")
    )


def deduplicate_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records of the target without the copies that repeated batches and reruns left."""
    return distinct_records(target(spark, base_dir)).drop("load_id")


DEDUPLICATE_TARGET_SQL = (
    f"SELECT {', '.join(CUSTOMER_FIELDS[:-1])}, zip AS zip_code, min(loaded_at) AS first_loaded, count(*) AS copies "
    f"FROM (SELECT *, {q.zfill('zip_code', 5)} AS zip FROM target_rows) GROUP BY {', '.join(CUSTOMER_FIELDS[:-1])}, zip"
)


# --- Earlier loads ----------------------------------------------------------------


def latest_committed_batches(log: DataFrame) -> DataFrame:
    """(load_id, batch_id, row_count) of each committed batch, from its latest committed log row."""
    committed = log.filter(F.col("status") == F.lit("committed"))
    return latest_per_key(committed, ["load_id", "batch_id"], ["logged_at"], ["row_count"])


def first_delivery_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """(file_name, n): lines of each file's earliest delivery, repeats included."""
    lines = read_table(spark, base_dir, "feed_lines")
    per_delivery = lines.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("n"))
    return per_delivery.groupBy("file_name").agg(F.min_by("n", "received_at").alias("n"))


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load: rows its log says it committed, rows the target holds for it, and
    whether the log knows it. Sides are unioned and grouped once by load_id."""
    log = read_table(spark, base_dir, "load_log")
    logged = latest_committed_batches(log).groupBy("load_id").agg(F.sum("row_count").alias("logged_rows"))
    known = log.select("load_id").distinct()
    held = target(spark, base_dir).groupBy("load_id").agg(F.count(F.lit(1)).alias("target_count"))
    sides = (
        logged.select("load_id", "logged_rows", F.lit(None).cast("bigint").alias("target_count"), F.lit(False).alias("in_log"))
        .unionByName(known.select("load_id", F.lit(None).cast("bigint").alias("logged_rows"), F.lit(None).cast("bigint").alias("target_count"), F.lit(True).alias("in_log")))
        .unionByName(held.select("load_id", F.lit(None).cast("bigint").alias("logged_rows"), "target_count", F.lit(False).alias("in_log")))
    )
    return sides.groupBy("load_id").agg(
        F.coalesce(F.sum("logged_rows"), F.lit(0)).cast("bigint").alias("logged_rows"),
        F.coalesce(F.sum("target_count"), F.lit(0)).cast("bigint").alias("target_count"),
        F.bool_or("in_log").alias("in_log"),
    )


LOAD_AUDIT_SQL = (
    "WITH b AS (SELECT load_id, batch_id, arg_max(row_count, logged_at) AS rc FROM load_log "
    "WHERE status = 'committed' GROUP BY load_id, batch_id), "
    "ids AS (SELECT load_id FROM load_log UNION SELECT load_id FROM target_rows) "
    "SELECT ids.load_id, CAST(coalesce((SELECT sum(rc) FROM b WHERE b.load_id = ids.load_id), 0) AS BIGINT) AS logged_rows, "
    "(SELECT count(*) FROM target_rows t WHERE t.load_id = ids.load_id) AS target_count, "
    "ids.load_id IN (SELECT load_id FROM load_log) AS in_log FROM ids"
)


def load_run_summary(spark: SparkSession, base_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Per earlier load: batches expected, committed and failed, rows committed, and
    whether it finished. A COPY load of n lines expects ceiling(n / batch_size)
    batches, a JDBC load one."""
    log = read_table(spark, base_dir, "load_log")
    runs = log.groupBy("load_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("method").alias("method"),
        F.count_if(F.col("status") == F.lit("failed")).alias("failed_attempts"),
    )
    done = latest_committed_batches(log).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("committed"), F.sum("row_count").alias("rows_committed")
    )
    sizes = first_delivery_lines(spark, base_dir)
    n = F.coalesce(F.col("n"), F.lit(0))
    expected = F.when(
        F.col("method") == F.lit("copy"), F.floor((n + F.lit(batch_size - 1)) / F.lit(batch_size))
    ).otherwise(F.lit(1))
    out = runs.join(done, "load_id", "left").join(sizes, "file_name", "left")
    committed = F.coalesce(F.col("committed"), F.lit(0)).cast("bigint")
    return out.select(
        "load_id",
        "file_name",
        "method",
        expected.cast("bigint").alias("expected"),
        committed.alias("committed"),
        F.col("failed_attempts").cast("bigint").alias("failed_attempts"),
        F.coalesce(F.col("rows_committed"), F.lit(0)).cast("bigint").alias("rows_committed"),
        F.when(committed == expected, F.lit("complete")).otherwise(F.lit("stopped")).alias("status"),
    )


LOAD_RUN_SUMMARY_SQL = (
    "WITH b AS (SELECT load_id, batch_id, arg_max(row_count, logged_at) AS rc FROM load_log "
    "WHERE status = 'committed' GROUP BY load_id, batch_id), "
    "n AS (SELECT file_name, arg_min(c, received_at) AS n FROM (SELECT file_name, received_at, count(*) AS c "
    "FROM feed_lines GROUP BY 1, 2) GROUP BY file_name), "
    "r AS (SELECT load_id, min(file_name) AS file_name, min(method) AS method, "
    "count(*) FILTER (WHERE status = 'failed') AS failed_attempts FROM load_log GROUP BY load_id) "
    "SELECT r.load_id, r.file_name, r.method, "
    "CAST(CASE WHEN r.method = 'copy' THEN ceil(coalesce(n.n, 0) / 20000) ELSE 1 END AS BIGINT) AS expected, "
    "(SELECT count(*) FROM b WHERE b.load_id = r.load_id) AS committed, failed_attempts, "
    "CAST(coalesce((SELECT sum(rc) FROM b WHERE b.load_id = r.load_id), 0) AS BIGINT) AS rows_committed, "
    "CASE WHEN (SELECT count(*) FROM b WHERE b.load_id = r.load_id) = "
    "CASE WHEN r.method = 'copy' THEN ceil(coalesce(n.n, 0) / 20000) ELSE 1 END THEN 'complete' ELSE 'stopped' END AS status "
    "FROM r LEFT JOIN n USING (file_name)"
)


def missing_copy_batches(spark: SparkSession, base_dir: str, log: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batches of the COPY loads in ``log`` that no attempt committed.

    Each load's batches are enumerated from its file's line count, and the
    committed (load_id, batch_id) pairs are removed with an anti join.
    """
    copies = log.filter(F.col("method") == F.lit("copy"))
    loads = copies.groupBy("load_id").agg(F.min("file_name").alias("file_name"))
    sized = loads.join(first_delivery_lines(spark, base_dir), "file_name", "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0))
    )
    batches = F.floor((F.col("n") + F.lit(batch_size - 1)) / F.lit(batch_size)).cast("bigint")
    planned = sized.filter(batches > 0).select(
        "load_id", "file_name", "n", F.explode(F.sequence(F.lit(0).cast("bigint"), batches - 1)).alias("batch_id")
    )
    committed = copies.filter(F.col("status") == F.lit("committed")).select("load_id", "batch_id").distinct()
    missing = planned.join(committed, ["load_id", "batch_id"], "left_anti")
    return missing.select(
        "load_id",
        "file_name",
        "batch_id",
        (F.col("batch_id") * F.lit(batch_size)).alias("first_row"),
        F.least(F.lit(batch_size).cast("bigint"), F.col("n") - F.col("batch_id") * F.lit(batch_size)).alias("row_count"),
    )


def resume_copy_load(spark: SparkSession, base_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batches of earlier COPY loads that no attempt committed: what a restart must load."""
    return missing_copy_batches(spark, base_dir, read_table(spark, base_dir, "load_log"), batch_size)


RESUME_COPY_LOAD_SQL = (
    "WITH n AS (SELECT file_name, arg_min(c, received_at) AS n FROM (SELECT file_name, received_at, count(*) AS c "
    "FROM feed_lines GROUP BY 1, 2) GROUP BY file_name), "
    "l AS (SELECT load_id, min(file_name) AS file_name FROM load_log WHERE method = 'copy' GROUP BY load_id), "
    "p AS (SELECT l.load_id, l.file_name, coalesce(n.n, 0) AS n, b.batch_id FROM l LEFT JOIN n USING (file_name), "
    "LATERAL (SELECT unnest(range(0, CAST(ceil(coalesce(n.n, 0) / 20000) AS BIGINT))) AS batch_id) b) "
    "SELECT load_id, file_name, batch_id, batch_id * 20000 AS first_row, least(20000, n - batch_id * 20000) AS row_count "
    "FROM p WHERE NOT EXISTS (SELECT 1 FROM load_log g WHERE g.method = 'copy' AND g.status = 'committed' "
    "AND g.load_id = p.load_id AND g.batch_id = p.batch_id)"
)


# Jobs of this module that need only a session and the folder of the tables.
JOBS = [
    "right_justify_ids",
    "left_justify_addresses",
    "join_target_fields",
    "target_duplicates",
    "customer_versions",
    "latest_feed_records",
    "reconcile_feed_target",
    "new_feed_records",
    "upsert_target",
    "deduplicate_target",
    "load_audit",
    "load_run_summary",
    "resume_copy_load",
]
