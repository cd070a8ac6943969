"""What the feed says about each customer over time.

Ids count without their leading zeros, since some files pad them, and lines
without an id are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecut import sqltext as q
from linecut.operators.components import connected_components
from linecut.operators.latest import latest_per_key
from linecut.plans.customers import parsed_feed
from linecut.plans.target import DETAIL_FIELDS

PLACE = ("received_at", "file_name", "line_no", "value")


def identified_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed feed lines that carry an id, with the place of each line."""
    parsed = parsed_feed(spark, base_dir, keep=PLACE)
    return parsed.withColumn("id", F.ltrim("id", F.lit("0"))).where("id <> ''")


def address_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's distinct addresses in the order of delivery, with the first and
    last time each was reported and the number of files that carry it."""
    lines = identified_lines(spark, base_dir).where("address <> ''")
    # One row per file first: counting files then needs no set of names per address.
    per_file = lines.groupBy("id", "address", "file_name").agg(
        F.min(F.struct(*PLACE)).alias("first"), F.max("received_at").alias("last_received")
    )
    addresses = per_file.groupBy("id", "address").agg(
        F.min("first").alias("first"), F.max("last_received").alias("last_received"), F.count(F.lit(1)).alias("files")
    )
    position = F.row_number().over(Window.partitionBy("id").orderBy("first")).cast("bigint")
    return addresses.select(
        "id", position.alias("position"), "address", F.col("first.received_at").alias("first_received"), "last_received", "files"
    )


ADDRESS_MOVES_SQL = (
    "WITH a AS (SELECT ltrim(p.id, '0') AS id, address, min(row(received_at, file_name, line_no, value)) AS f, "
    "min(received_at) AS first_received, max(received_at) AS last_received, count(DISTINCT file_name) AS files "
    f"FROM {q.parsed()} p WHERE ltrim(p.id, '0') <> '' AND address <> '' GROUP BY 1, 2) "
    "SELECT id, row_number() OVER (PARTITION BY id ORDER BY f) AS position, address, first_received, last_received, files FROM a"
)


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions of each customer's details with the time from which and until which they held.

    Of lines received at once the last one counts. Equal details in a row are one
    version; details that come back later start another.
    """
    lines = identified_lines(spark, base_dir)
    counting = latest_per_key(lines, ["id", "received_at"], ["file_name", "line_no", "value"], DETAIL_FIELDS)
    in_time = Window.partitionBy("id").orderBy("received_at")
    details = F.struct(*DETAIL_FIELDS)
    starts = counting.withColumn("_same", F.lag(details).over(in_time).eqNullSafe(details)).where("NOT _same")
    return starts.select(
        "id", *DETAIL_FIELDS, F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_time).alias("valid_to")
    )


CUSTOMER_HISTORY_SQL = (
    f"WITH l AS (SELECT ltrim(p.id, '0') AS cid, {', '.join(DETAIL_FIELDS)}, received_at, row_number() OVER (PARTITION BY ltrim(p.id, '0'), "
    f"received_at ORDER BY file_name DESC, line_no DESC, value DESC) AS rn FROM {q.parsed()} p), "
    f"v AS (SELECT *, row({', '.join(DETAIL_FIELDS)}) AS d, lag(row({', '.join(DETAIL_FIELDS)})) OVER (PARTITION BY cid ORDER BY received_at) AS before "
    "FROM l WHERE rn = 1 AND cid <> '') "
    f"SELECT cid AS id, {', '.join(DETAIL_FIELDS)}, received_at AS valid_from, "
    "lead(received_at) OVER (PARTITION BY cid ORDER BY received_at) AS valid_to FROM v WHERE before IS DISTINCT FROM d"
)


def link_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids that belong to one customer, because lines with the same names and address connect them.

    ``customer_id`` is the customer's least id by number and ``ids`` the number of its
    ids. Each name and address only links its ids to the least of them, so a common one adds
    no more links than it has ids. Ids are compared as text, longer ones being greater, and may have any length.
    """
    records = parsed_feed(spark, base_dir).select(F.ltrim("id", F.lit("0")).alias("id"), "first_name", "last_name", "address")
    person = ["first_name", "last_name", "address"]
    known = records.where(F.col("id").rlike("^[0-9]+$")).where(" AND ".join(f"{c} != ''" for c in person)).distinct()
    known = known.withColumn("node", F.concat(F.lpad(F.length("id").cast("string"), 6, "0"), "id"))
    least = known.groupBy(*person).agg(F.min("node").alias("least"))
    links = known.join(least, person).select("node", "least").where("node != least")
    found = connected_components(links, "node", "least")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    plain = lambda c: F.substr(c, F.lit(7))
    return found.join(sizes, "component").select(plain("node").alias("id"), plain("component").alias("customer_id"), "ids")


# Jobs of this module that need only a session and the folder of the tables.
JOBS = [
    "address_moves",
    "customer_history",
    "link_customers",
]
