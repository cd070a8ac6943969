"""Rolling counts from stored summaries, and a generated feed that resembles the delivered one."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from linecut.functions.checks import misfit_reason
from linecut.functions.text import clean_line
from linecut.layout import STANDARD
from linecut.plans.customers import parsed_feed
from linecut.plans.generation import generate_realistic_feed
from linecut.plans.monitoring import rolling_customer_counts
from linecut.sources.fixed_width import field_columns


def test_rolling_counts_follow_new_deliveries(spark, sf_small, tmp_path):
    tables, store = str(tmp_path / "tables"), str(tmp_path / "store")
    feed = spark.read.parquet(f"{sf_small}/feed_lines.parquet")
    spark.read.parquet(f"{sf_small}/layout_fields.parquet").write.parquet(f"{tables}/layout_fields.parquet")
    late = F.crc32("file_name") % 3 == 0
    feed.where(~late).write.parquet(f"{tables}/feed_lines.parquet")
    rolling_customer_counts(spark, tables, store)
    feed.where(late).write.mode("append").parquet(f"{tables}/feed_lines.parquet")
    got = {r.day: r for r in rolling_customer_counts(spark, tables, store).collect()}
    assert rolling_customer_counts(spark, tables, store).count() == len(got)

    rows = [(r.received_at.date(), r.state, r.id.lstrip("0")) for r in parsed_feed(spark, sf_small, keep=("received_at",)).collect()]
    assert set(got) == {day for day, _, _ in rows}
    for day, r in got.items():
        window = [(s, i) for d, s, i in rows if day - dt.timedelta(days=30) < d <= day]
        customers = len({i for _, i in window if i})
        assert (r.lines, r.ny_count) == (len(window), sum(s == "NY" for s, _ in window))
        assert abs(r.customers_est - customers) <= 0.05 * customers


def test_generated_feed_has_the_shares_of_the_delivered_one(spark, sf_small):
    n = 100_000
    made = generate_realistic_feed(spark, sf_small, n, seed=3)
    assert made.agg(F.count_distinct("record_no"), F.min("record_no"), F.max("record_no")).first() == (n, 1, n)
    feed = spark.read.parquet(f"{sf_small}/feed_lines.parquet")

    def shares(lines):
        judged = lines.select("record_no", "line", misfit_reason(F.col("line"), STANDARD).alias("reason")).select("record_no", "reason", *field_columns(F.col("line"), STANDARD))
        rows = judged.collect()
        fits = [r for r in rows if r.reason is None]
        assert all(r.record_no is None or int(r.id) == r.record_no for r in fits)
        found = {("blank",): sum(r.reason == "blank" for r in rows) / len(rows), ("fits",): len(fits) / len(rows)}
        for parts in (("state", "city"), ("first_name",), ("last_name",), ("address",), ("zip_code",)):
            found |= {(parts, *k): v / len(fits) for k, v in Counter(tuple(r[p] for p in parts) for r in fits).items()}
        return found

    want = shares(feed.select(F.lit(None).cast("bigint").alias("record_no"), clean_line("value").alias("line")))
    got = shares(made)
    assert set(got) <= set(want)
    assert max(abs(want[k] - got.get(k, 0)) for k in want) < 0.006  # four standard deviations at this number of records
    again = generate_realistic_feed(spark, sf_small, 1000, seed=3).join(made.withColumnRenamed("line", "first"), "record_no")
    assert again.where("line = first").count() == 1000
