"""Figures that show how deliveries develop: rolling counts from stored summaries, and drift of their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecut import sqltext as q
from linecut.operators.small_join import join_counted
from linecut.plans.batches import DELIVERY
from linecut.session import new_run_dir, path_exists
from linecut.sources.fixed_width import parse_lines
from linecut.sources.tables import load_layout, read_table

#: Size of the sketches that count customers: 2**14 registers, a standard error of 0.8%.
SKETCH_BITS = 14


def summarize_deliveries(spark: SparkSession, base_dir: str, store: str) -> DataFrame:
    """Add a summary of each delivery that ``store`` doesn't know yet, and return all summaries.

    A summary has the delivery's ``lines``, ``ny_count`` and ``customers``, a sketch of its
    distinct ids that can be merged with others. Deliveries may come in any order.
    """
    lines = read_table(spark, base_dir, "feed_lines")
    if path_exists(spark, store):
        lines = join_counted(lines, spark.read.parquet(store).select(*DELIVERY), DELIVERY, "left_anti")
    records = parse_lines(lines, load_layout(spark, base_dir, "standard"), keep=DELIVERY)
    plain_id = F.ltrim("id", F.lit("0"))
    summary = records.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("state") == "NY").alias("ny_count"),
        F.hll_sketch_agg(F.when(plain_id != "", plain_id), F.lit(SKETCH_BITS)).alias("customers"),
    )
    summary.write.mode("append").parquet(store)
    return spark.read.parquet(store)


def rolling_counts(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per day with lines, the lines, NY lines and estimated customers of the ``days`` that end with it.

    Only the summaries are read. Those of one day are merged first, so each day passes on one row to the days after it.
    """
    merged = F.hll_union_agg("customers").alias("customers")
    sums = [F.sum(c).alias(c) for c in ("lines", "ny_count")]
    daily = summaries.groupBy(F.to_date("received_at").alias("day")).agg(*sums, merged)
    ahead = daily.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "lines", "ny_count", "customers")
    rolling = ahead.groupBy("day").agg(*sums, merged).join(daily.select("day"), "day", "left_semi")
    return rolling.select("day", "lines", "ny_count", F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("double").alias("customers_est"))


def rolling_customer_counts(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Lines, NY lines and different customers of the last 30 days, for each day with deliveries.

    With the same ``store`` a later run reads only the deliveries that are new.
    """
    return rolling_counts(summarize_deliveries(spark, base_dir, store or f"{new_run_dir(spark, 'summaries')}/store"))


def delivery_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each delivery's mix of states departs from all lines that arrived before it, from 0 to 1.

    ``drift`` is half the sum of the differences in share. A state that the delivery lacks
    adds its whole earlier share, so only the states in it have to be looked up: what is
    left of the earlier lines belongs to the others. It is null where nothing came before.
    """
    records = parse_lines(read_table(spark, base_dir, "feed_lines"), load_layout(spark, base_dir, "standard"), keep=DELIVERY)
    counts = records.groupBy(*DELIVERY, "state").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each time of arrival, and for each state and such a time.
    before = counts.groupBy("received_at").agg(F.sum("n").alias("n")).select("received_at", F.sum("n").over(earlier).alias("all_before"))
    states = counts.groupBy("state", "received_at").agg(F.sum("n").alias("n"))
    states = states.select("state", "received_at", F.coalesce(F.sum("n").over(earlier.partitionBy("state")), F.lit(0)).alias("before"))
    sizes = counts.groupBy(*DELIVERY).agg(F.sum("n").alias("lines"))
    rows = counts.join(states, ["state", "received_at"]).join(sizes, DELIVERY).join(before, "received_at")
    whole = lambda c: F.col(c).cast("decimal(18, 0)")
    apart = F.abs(whole("n") * whole("all_before") - whole("before") * whole("lines"))
    summed = rows.groupBy(*DELIVERY, "lines", "all_before").agg(F.sum(apart).alias("apart"), F.sum("before").alias("shared"))
    rest = whole("lines") * (whole("all_before") - whole("shared"))
    return summed.select(*DELIVERY, "lines", ((F.col("apart") + rest).cast("double") / (2 * whole("lines") * whole("all_before")).cast("double")).alias("drift"))


DELIVERY_DRIFT_SQL = (
    f"WITH c AS (SELECT file_name, received_at, state, count(*) AS n FROM {q.parsed()} GROUP BY ALL), "
    "d AS (SELECT file_name, received_at, CAST(sum(n) AS BIGINT) AS lines FROM c GROUP BY ALL), "
    "e AS (SELECT d.file_name, d.received_at, o.state, sum(o.n) AS n FROM d JOIN c o ON o.received_at < d.received_at GROUP BY ALL), "
    "t AS (SELECT file_name, received_at, sum(n) AS total FROM e GROUP BY ALL), "
    "s AS (SELECT file_name, received_at, sum(abs(coalesce(c.n, 0) / lines - coalesce(e.n, 0) / total)) / 2 AS drift "
    "FROM (SELECT * FROM c) c FULL JOIN e USING (file_name, received_at, state) JOIN d USING (file_name, received_at) "
    "JOIN t USING (file_name, received_at) GROUP BY ALL) "
    "SELECT file_name, received_at, lines, drift FROM d LEFT JOIN s USING (file_name, received_at)"
)


# Jobs of this module that need only a session and the folder of the tables.
JOBS = [
    "rolling_customer_counts",
    "delivery_drift",
]
