"""Files that are delivered again with corrections: what changed, and the same change in the database."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecut import sqltext as q
from linecut.operators.small_join import join_counted
from linecut.plans.batches import DELIVERY, numbered_lines, with_delivery_ordinal
from linecut.plans.customers import CUSTOMER_FIELDS
from linecut.session import new_run_dir, ship_code
from linecut.sinks.bulk import batch_name, load_batches
from linecut.sources.fixed_width import parse_lines
from linecut.sources.tables import load_layout, read_table

FIELDS = ", ".join(CUSTOMER_FIELDS)


def redelivery_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that a later delivery of a file holds more or less often than the one before it.

    A row has the later delivery, the record and ``change``, its lines there minus its
    lines before. The order of lines doesn't matter. Every delivery's records are counted
    once; the counts then speak for it and against its successor.
    """
    layout = load_layout(spark, base_dir, "standard")
    lines = read_table(spark, base_dir, "feed_lines")
    order = Window.partitionBy("file_name").orderBy("received_at")
    deliveries = lines.select(*DELIVERY).distinct().select(
        *DELIVERY, F.lag("received_at").over(order).isNotNull().alias("_again"), F.lead("received_at").over(order).alias("_next")
    )
    again = deliveries.where("_again OR _next IS NOT NULL")
    records = parse_lines(join_counted(lines, again, DELIVERY), layout, fill=False, keep=(*DELIVERY, "_again", "_next"))
    counted = records.groupBy(*DELIVERY, "_again", "_next", *CUSTOMER_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    here = F.when(F.col("_again"), F.struct(F.col("received_at").alias("at"), F.col("n").alias("n")))
    after = F.when(F.col("_next").isNotNull(), F.struct(F.col("_next").alias("at"), (-F.col("n")).alias("n")))
    votes = counted.select("file_name", *CUSTOMER_FIELDS, F.explode(F.array_compact(F.array(here, after))).alias("v"))
    changes = votes.groupBy("file_name", F.col("v.at").alias("received_at"), *CUSTOMER_FIELDS).agg(F.sum("v.n").alias("change"))
    return changes.where("change != 0")


REDELIVERY_CHANGES_SQL = (
    f"WITH c AS (SELECT file_name, received_at, {FIELDS}, count(*) AS n FROM {q.parsed(fill=False)} GROUP BY ALL), "
    "d AS (SELECT file_name, received_at, lag(received_at) OVER (PARTITION BY file_name ORDER BY received_at) AS before "
    "FROM (SELECT DISTINCT file_name, received_at FROM feed_lines)), "
    f"v AS (SELECT c.* FROM c JOIN d USING (file_name, received_at) WHERE before IS NOT NULL UNION ALL "
    f"SELECT file_name, d.received_at, {FIELDS}, -n FROM c JOIN d USING (file_name) WHERE c.received_at = before) "
    f"SELECT file_name, received_at, {FIELDS}, CAST(sum(n) AS BIGINT) AS change FROM v GROUP BY ALL HAVING sum(n) <> 0"
)


def apply_redeliveries(spark: SparkSession, base_dir: str, loader, size: int = 20_000, connections: int = 32) -> DataFrame:
    """Bring the loader's table in line with the last delivery of every file, and return the changes that this took.

    The first delivery of a file is loaded in batches of ``size`` lines. Each later one
    only adds and takes away the rows that differ from the one before, in one
    transaction, which also records that it is done. So a stopped run can be started
    again, and a second run changes nothing. The files are worked on in parallel, each by one task
    that holds the rows its redeliveries change.
    """
    ship_code()
    work = new_run_dir(spark, "redeliveries")
    lines = read_table(spark, base_dir, "feed_lines")
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    numbered = with_delivery_ordinal(numbered_lines(join_counted(lines, first, DELIVERY)))
    batched = numbered.select(*DELIVERY, F.floor(F.col("ordinal") / size).cast("bigint").alias("batch_id"), "value")
    rows = parse_lines(batched, load_layout(spark, base_dir, "standard"), fill=False, keep=(*DELIVERY, "batch_id"))
    load_batches(rows, [*DELIVERY, "batch_id"], CUSTOMER_FIELDS, loader, f"{work}/first", "first deliveries", connections)

    redelivery_changes(spark, base_dir).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")

    def change(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        done = []
        for delivery, part in rows.groupby("received_us"):  # in the order of arrival
            records = list(part[CUSTOMER_FIELDS].itertuples(index=False, name=None))
            done.append(loader.change_rows(records, part["change"].tolist(), batch_name("redelivery", [*key, delivery])))
        return pd.DataFrame({"file_name": key[0], "rows": [sum(done)]})

    spread = changes.withColumn("received_us", F.unix_micros("received_at")).repartition(connections, "file_name")
    spread.groupBy("file_name").applyInPandas(change, "file_name string, rows bigint").write.parquet(f"{work}/applied")
    return changes


# Jobs of this module that need only a session and the folder of the tables.
JOBS = [
    "redelivery_changes",
]
