"""Learning a file's field boundaries from its lines alone.

In a fixed-width file every field is padded with spaces, so some columns are
blank in nearly every line: the padding at the end of a left-aligned field and
the separator after it. The last column of each such run is a separator and
the next column starts a field. A run that begins at column 0 is the padding in
front of a right-aligned first field, not a separator; a run reaching the line
end is the padding of the last field.

Spaces are counted per delivery and position with partial aggregation; the
windows below only ever see one delivery's candidate columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecut.functions.text import clean_line, is_blank
from linecut.operators.profile import space_counts
from linecut.session import shared_dir
from linecut.sources.tables import read_table

DELIVERY = ["file_name", "received_at"]


def infer_boundaries(lines: DataFrame, threshold: float = 0.9, line_col: str = "line") -> DataFrame:
    """Per delivery: non-blank lines, their median width, and the inferred field
    starts (0 first), from columns that are spaces in at least ``threshold`` of lines."""
    # One row per delivery, used three times below: kept once in the shared
    # checkpoint folder rather than recomputed from the lines each time.
    shared_dir(lines.sparkSession)
    stats = lines.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(F.char_length(line_col), 0.5, 10000).alias("line_width"),
    ).checkpoint(eager=True)
    counts = space_counts(lines, line_col, keys=DELIVERY).drop("lines").withColumnRenamed("position", "pos")
    blanks = counts.join(stats, DELIVERY)
    share = F.col("spaces") / F.col("lines")
    padded = blanks.filter((F.col("spaces") >= F.lit(threshold) * F.col("lines")) & (F.col("pos") < F.col("line_width")))
    by_pos = Window.partitionBy(*DELIVERY).orderBy("pos")
    runs = padded.withColumn(
        "_new_run", F.when(F.lag("pos").over(by_pos) == F.col("pos") - 1, F.lit(0)).otherwise(F.lit(1))
    ).withColumn("_run", F.sum("_new_run").over(by_pos.rowsBetween(Window.unboundedPreceding, 0)))
    per_run = Window.partitionBy(*DELIVERY, "_run")
    ends = runs.withColumn("_first", F.min("pos").over(per_run)).withColumn("_last", F.max("pos").over(per_run))
    candidates = ends.filter(
        (F.col("pos") == F.col("_last")) & (F.col("_first") > 0) & (F.col("pos") + 1 < F.col("line_width"))
    ).select(*DELIVERY, (F.col("pos") + 1).alias("pos"))
    # A field starts where most lines hold a character, not more padding.
    at_start = blanks.select(*DELIVERY, "pos", share.alias("_share"))
    starting = candidates.join(at_start, [*DELIVERY, "pos"], "left").filter(
        F.coalesce(F.col("_share"), F.lit(0.0)) <= F.lit(0.5)
    )
    cuts = starting.groupBy(*DELIVERY).agg(F.collect_list("pos").alias("_starts"))
    starts = F.array_sort(F.concat(F.array(F.lit(0)), F.coalesce(F.col("_starts"), F.array().cast("array<int>"))))
    return stats.join(cuts, DELIVERY, "left").select(
        *DELIVERY, "lines", F.col("line_width").cast("bigint").alias("line_width"), starts.alias("field_starts")
    )


def infer_layout(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    """Inferred field starts of every delivery of both senders, and the known
    layout (from the layout table) whose field starts they equal, else 'unknown'.

    ``lines`` says how many non-blank lines the starts rest on: in a delivery of a
    few lines, a space that all of them happen to share looks like padding.
    """
    both = read_table(spark, base_dir, "feed_lines").select(*DELIVERY, "value").unionByName(
        read_table(spark, base_dir, "compact_lines").select(*DELIVERY, "value")
    )
    lines = both.select(*DELIVERY, clean_line("value").alias("line")).filter(~is_blank("line"))
    inferred = infer_boundaries(lines, threshold)
    known = read_table(spark, base_dir, "layout_fields").groupBy("layout").agg(
        F.array_sort(F.collect_set(F.col("start").cast("int"))).alias("field_starts")
    )
    matched = inferred.join(known, "field_starts", "left")
    return matched.select(
        *DELIVERY, "lines", "line_width", "field_starts", F.coalesce(F.col("layout"), F.lit("unknown")).alias("layout")
    )


# Jobs of this module that need only a session and the folder of the tables.
JOBS = [
    "infer_layout",
]
