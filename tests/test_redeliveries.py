"""A table of customers follows corrected deliveries by their differences."""

from __future__ import annotations

import pytest

from linecut.layout import STANDARD
from linecut.plans.customers import CUSTOMER_FIELDS
from linecut.plans.redeliveries import apply_redeliveries
from linecut.sinks.bulk import SqliteLoader
from linecut.sources.fixed_width import parse_lines


class Stops(SqliteLoader):
    def change_rows(self, records, changes, batch):
        if '"b.txt"' in batch:
            raise RuntimeError("stopped on purpose")
        return super().change_rows(records, changes, batch)


def record(number, state="NY"):
    # A made-up customer.
    return f"{number:>8} {'Ada':<20} {'Vega':<20} {'8 Quarry Lane':<30} {'Westmere':<20} {state:<6} {'10931':<10}"


def test_the_table_ends_with_each_last_delivery(spark, odd_dir, tmp_path):
    first = [record(k) for k in range(8)] + ["", record(3)]
    third = [record(k, "OH") if k == 5 else record(k) for k in range(1, 8)] + [record(20), record(20), record(3)]
    deliveries = {("a.txt", 1): first, ("a.txt", 3): third, ("a.txt", 4): third[::-1], ("b.txt", 2): first, ("b.txt", 5): first[2:], ("c.txt", 2): first}
    rows = [(name, n, value, at) for (name, at), values in deliveries.items() for n, value in enumerate(values, 1)]
    tables = tmp_path / "tables"
    feed = spark.createDataFrame(rows, "file_name string, line_no bigint, value string, at bigint")
    feed.selectExpr("file_name", "line_no", "value", "timestamp_seconds(at) AS received_at").write.parquet(f"{tables}/feed_lines.parquet")
    spark.read.parquet(f"{odd_dir}/layout_fields.parquet").write.parquet(f"{tables}/layout_fields.parquet")

    args = (str(tmp_path / "t.db"), "customer_data", CUSTOMER_FIELDS)
    loader = SqliteLoader(*args)
    loader.create_table()
    with pytest.raises(Exception, match="stopped on purpose"):
        apply_redeliveries(spark, str(tables), Stops(*args), size=4)
    last = spark.createDataFrame([(v,) for values in (third, first[2:], first) for v in values], "value string")
    want = sorted(map(tuple, parse_lines(last, STANDARD, fill=False).collect()))
    for _ in range(2):
        changes = apply_redeliveries(spark, str(tables), loader, size=4).collect()
        assert sorted(loader.rows()) == want
    assert sorted((r.file_name, r.received_at.second, r.id, r.state, r.change) for r in changes) == [
        ("a.txt", 3, "", "", -1), ("a.txt", 3, "0", "NY", -1), ("a.txt", 3, "20", "NY", 2), ("a.txt", 3, "5", "NY", -1), ("a.txt", 3, "5", "OH", 1),
        ("b.txt", 5, "0", "NY", -1), ("b.txt", 5, "1", "NY", -1),
    ]
