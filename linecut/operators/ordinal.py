"""Gap-free row ordinals in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order (Spark samples
the keys and splits them into many partitions), materialised once, and then:

1. each row gets ``monotonically_increasing_id()``, which is the partition
   number in the upper bits and the position inside the partition below;
2. rows are counted per partition - a table with one row per partition;
3. a running sum over that small table gives each partition's first ordinal,
   which is broadcast back and added to the position.

The materialisation (a reliable checkpoint in the shared checkpoint folder)
guarantees that the counting pass and the numbering pass see exactly the same
partitions; recomputing the sort would sample new range bounds. A scan-order
id is the last sort key, so a key repeated millions of times (exact copies of
one line) is still split across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecut.session import shared_dir

_POSITION_BITS = 33


def with_row_index(
    df: DataFrame, order: Sequence[str | Column], name: str = "row_index", partitions: int | None = None
) -> DataFrame:
    """``df`` with a 0-based, gap-free ``name`` column following ``order``.

    Rows equal on every ``order`` column are numbered in scan order. The result
    reads from a checkpoint, so its lineage is cut and a lost executor costs a
    re-read, not a re-sort.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if partitions is None:
        # At least one range per input split, so no range is larger than the
        # splits the scan already produced, however small the default is.
        default = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(default, df.rdd.getNumPartitions())
    tagged = df.withColumn("_scan_id", F.monotonically_increasing_id())
    keys = [F.col(c) if isinstance(c, str) else c for c in order] + [F.col("_scan_id")]
    ordered = tagged.repartitionByRange(partitions, *keys)
    ordered = ordered.sortWithinPartitions(*keys).drop("_scan_id")
    kept = ordered.checkpoint(eager=True)

    located = kept.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = located.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = located.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(name, (F.col("_offset") + position).cast("bigint")).drop(
        "_mid", "_part", "_offset"
    )
