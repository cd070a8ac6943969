"""Resolve "not modified" captures of a web archive to the response they refer to.

A crawler that gets status 304 stores a revisit record without a body. Its page is
the latest full response for the same canonical URL that was captured before, if
the validators agree; the headers of the 304 then update those of the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecut.llm.components import saved

#: Headers that describe the stored body or one connection, which a 304 may not change.
NOT_UPDATED = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def canonical_url(url: str) -> Column:
    """Host and path without scheme, "www.", default port, fragment or last slash, and with query parameters in order."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^(?i)https?://(?:[^/?@]*@)?(?:www\d*\.)?", "")
    site = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    ordered = F.array_join(F.array_sort(F.array_remove(F.split(query, "&"), "")), "&")
    return F.concat(site, path, F.when(ordered != "", F.concat(F.lit("?"), ordered)).otherwise(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Per revisit: ``record_id``, ``url``, ``captured``, ``response_id``, ``outcome`` and ``headers``.

    ``records`` has ``record_id``, ``kind`` ("response" or "revisit"), ``url``,
    ``captured`` (timestamp) and ``headers`` (a map with lower-case names). The
    latest full response before the revisit is looked at; of responses captured at
    once, the greatest ``record_id``. ``outcome`` is "resolved"; "changed" if the
    entity tags differ or, where one is missing, the last-modified dates; or
    "missing" if there is no earlier response. ``headers`` are those of the response,
    updated by the revisit, or the revisit's own where it isn't resolved. Two
    records without validators agree. A null URL or time leads to "missing".

    Records are sorted over all tasks by URL and time, so a URL with very many
    captures spreads over many of them. Each task looks back among its own rows;
    a small table says what the tasks before it last saw of a URL.
    """
    rows = records.select(
        "record_id", "kind", "url", "captured", "headers", canonical_url("url").alias("page"), (F.col("kind") == "revisit").alias("later")
    )
    # At equal times revisits come first: a response must be earlier.
    order = ["page", "captured", F.desc("later"), "record_id"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(rows.withColumn("task", F.spark_partition_id()))
    usable = (F.col("kind") == "response") & F.col("captured").isNotNull() & F.col("page").isNotNull()
    response = F.when(usable, F.struct("captured", "record_id", "headers"))

    ends = rows.where(usable).groupBy("page", "task").agg(F.max(F.struct("captured", "record_id")).alias("key"))
    ends = ends.join(rows.select("task", "page", F.struct("captured", "record_id").alias("key"), response.alias("last")), ["page", "task", "key"])
    spans = rows.select("page", "task").distinct().join(ends.select("page", "task", "last").dropDuplicates(["page", "task"]), ["page", "task"], "left")
    past = Window.partitionBy("page").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("page", "task", F.last("last", ignorenulls=True).over(past).alias("carried"))

    so_far = Window.partitionBy("task", "page").orderBy("captured", F.desc("later"), "record_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("own", F.last(response, ignorenulls=True).over(so_far)).where("kind = 'revisit'")
    both = seen.join(carried, ["page", "task"], "left").withColumn(
        "found", F.when(F.col("captured").isNotNull(), F.coalesce("own", "carried"))
    )

    def header(column: str, name: str) -> Column:
        return F.try_element_at(F.col(column), F.lit(name))

    tag, old_tag = (F.regexp_replace(header(c, "etag"), "^W/", "") for c in ("headers", "found.headers"))
    date, old_date = header("headers", "last-modified"), header("found.headers", "last-modified")
    agree = F.when(tag.isNotNull() & old_tag.isNotNull(), tag == old_tag).otherwise(F.coalesce(date == old_date, F.lit(True)))
    outcome = F.when(F.col("found").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    allowed = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, _: ~k.isin(*NOT_UPDATED))
    kept = F.map_filter(F.coalesce("found.headers", F.create_map().cast("map<string,string>")), lambda k, _: ~F.array_contains(F.map_keys(allowed), k))
    return both.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured",
        F.when(F.col("outcome") == "resolved", F.col("found.record_id")).alias("response_id"),
        "outcome",
        F.when(F.col("outcome") == "resolved", F.map_concat(kept, allowed)).otherwise(F.col("headers")).alias("headers"),
    )
