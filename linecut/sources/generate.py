"""Deterministic test files: records cycling through template rows.

Record ``i`` (1-based) uses template ``(i - 1) mod k``. Ids come from
``spark.range`` or from id ranges cut into fixed-size chunks, so generation is
spread over many tasks however large the request; Spark chooses the join with the
template table by its size.

Sizes are computed, not measured: a record is the id right-aligned to the id
width plus the template fields left-aligned to theirs, one space between and
LF at the end, so its UTF-8 size is the id's digits (or the id width) plus a
per-template constant. The size of a whole file then has a closed form over
the ranges of ids with the same number of digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecut.functions.text import utf8_bytes
from linecut.layout import Layout
from linecut.sinks.fixed_width import format_line

#: Ids made by one task: at least so many, and so many more that there are at most ``MOST_CHUNKS`` tasks.
LEAST_CHUNK = 250_000
MOST_CHUNKS = 50_000


def chunk_size(ids: int) -> int:
    return max(LEAST_CHUNK, -(-ids // MOST_CHUNKS))


def template_count(templates: DataFrame) -> int:
    """Number of templates; records can't be made from an empty table."""
    k = templates.count()
    if k == 0:
        raise ValueError("the template table is empty")
    return k


def cycle_records(ids: DataFrame, templates: DataFrame, k: int, id_col: str = "id") -> DataFrame:
    """Attach to each id the fields of template ``(id - 1) mod k``."""
    tagged = ids.withColumn("template_no", ((F.col(id_col) - 1) % F.lit(k)).cast("bigint"))
    return tagged.join(templates, "template_no").drop("template_no")


def generate_records(spark: SparkSession, templates: DataFrame, n: int, chunk: int | None = None) -> DataFrame:
    """Records with ids 1..n cycling through the templates; n = 0 gives none."""
    k = template_count(templates)
    parts = max(1, -(-n // (chunk or chunk_size(n))))
    ids = spark.range(1, n + 1, numPartitions=parts)
    return cycle_records(ids, templates, k)


def rest_bytes(layout: Layout) -> Column:
    """UTF-8 bytes of a record apart from its id: each non-id field padded to
    its written width (never cut), the separators and the LF."""
    total = F.lit(len(layout.fields))  # separators plus the LF
    for f in layout.fields[1:]:
        v = F.coalesce(F.col(f.name), F.lit(""))
        total = total + utf8_bytes(v) + F.greatest(F.lit(f.width) - F.char_length(v), F.lit(0))
    return total.cast("bigint")


def id_bytes_sum(rows: Column, id_width: Column) -> Column:
    """Sum over ids 1..rows of max(digits(id), id_width): ids are grouped by
    their number of digits (1 to 18)."""

    def add(acc: Column, d: Column) -> Column:
        lo = F.pow(F.lit(10), d - 1).cast("bigint")
        hi = (F.pow(F.lit(10), d).cast("bigint") - 1)
        count = F.greatest(F.least(rows, hi) - lo + 1, F.lit(0).cast("bigint"))
        return acc + count * F.greatest(d.cast("bigint"), id_width)

    return F.aggregate(F.sequence(F.lit(1), F.lit(18)), F.lit(0).cast("bigint"), add)


def layout_sizes(templates: DataFrame, layouts: list[Layout]) -> DataFrame:
    """Per layout: the id width, the bytes of the record for id 1 and template 0,
    and the bytes of one full cycle of templates without ids (layout, id_width,
    record_bytes, cycle_rest, k)."""
    k = template_count(templates)
    aggs = []
    for i, lay in enumerate(layouts):
        rest = rest_bytes(lay)
        aggs.append(F.max(F.when(F.col("template_no") == 0, rest)).alias(f"r0_{i}"))
        aggs.append(F.sum(rest).alias(f"cyc_{i}"))
    one = templates.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(lay.name).alias("layout"),
                F.lit(lay.fields[0].width).cast("bigint").alias("id_width"),
                (F.col(f"r0_{i}") + F.greatest(F.lit(1), F.lit(lay.fields[0].width))).cast("bigint").alias("record_bytes"),
                F.col(f"cyc_{i}").cast("bigint").alias("cycle_rest"),
            )
            for i, lay in enumerate(layouts)
        ]
    )
    return one.select(F.inline(rows)).withColumn("k", F.lit(k).cast("bigint"))


def plan_sizes(requests: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per request: rows = the most whole template cycles that fit the target
    bytes, and file_bytes = the exact size of those rows."""
    joined = requests.join(sizes, "layout")
    rows = (F.floor(F.col("target_bytes") / (F.col("record_bytes") * F.col("k"))) * F.col("k")).cast("bigint")
    with_rows = joined.withColumn("rows", rows)
    file_bytes = id_bytes_sum(F.col("rows"), F.col("id_width")) + (F.col("rows") / F.col("k")).cast("bigint") * F.col(
        "cycle_rest"
    )
    return with_rows.withColumn("file_bytes", file_bytes.cast("bigint"))


def request_records(
    planned: DataFrame, templates: DataFrame, layouts: list[Layout], chunk: int | None = None
) -> DataFrame:
    """The records of every planned request (request_id, layout, rows): id 1..rows
    with its template fields and its line in the request's layout.

    Each request's id range is cut into chunks and every chunk gets its own
    partition, so a request of a billion rows is generated by many tasks.
    """
    k = template_count(templates)
    chunk = chunk or chunk_size(planned.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
    size = F.lit(chunk).cast("bigint")
    last = F.floor((F.col("rows") - 1) / F.lit(chunk)).cast("bigint")
    chunks = planned.filter(F.col("rows") > 0).select(
        "request_id", "layout", "rows", size.alias("size"), F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("c")
    )
    # The chunk table is tiny, so a plain hash shuffle would let adaptive
    # execution merge it into one partition and one task would expand every
    # chunk. An explicit round-robin count, one partition per chunk, is kept.
    n_chunks = chunks.count()
    spread = chunks.repartition(max(1, n_chunks))
    ids = spread.select(
        "request_id",
        "layout",
        F.explode(
            F.sequence(F.col("c") * F.col("size") + 1, F.least(F.col("rows"), (F.col("c") + 1) * F.col("size")))
        ).alias("id"),
    )
    # Pad the template fields once per template and layout; per record only the
    # id is right-justified and prefixed.
    tails = templates
    for i, lay in enumerate(layouts):
        rest = format_line(Layout(lay.name, lay.fields[1:]), on_overflow="extend")
        tails = tails.withColumn(f"_tail_{i}", rest)
    records = cycle_records(ids, tails, k)
    line = None
    for i, lay in enumerate(layouts):
        id_field = lay.fields[0]
        id_text = format_line(Layout(lay.name, (id_field,)), values={id_field.name: F.col("id")}, check_breaks=False)
        text = F.concat(id_text, F.lit(" "), F.col(f"_tail_{i}"))
        line = F.when(F.col("layout") == F.lit(lay.name), text) if line is None else line.when(
            F.col("layout") == F.lit(lay.name), text
        )
    return records.withColumn("line", line).drop(*[f"_tail_{i}" for i in range(len(layouts))])
