"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecut.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, so that a lost executor costs no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the least node it can reach) for every node that has an edge to another.

    Nodes are integers. Each round hangs every node below the least of its
    neighbours, first the larger neighbours and then the smaller ones, until all
    components are stars. A node with very many edges only ever contributes its
    least neighbour, found by a partial aggregation, and a join that adaptive
    execution can split; its neighbours are never gathered in one place.
    """
    now = saved(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    )
    state = None
    while True:
        count, check = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if (count, check) == state or not count:
            break
        state = (count, check)
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("m"))
        large = (
            both.join(least, F.col("u") == F.col("k"))
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("m", "k").alias("v"))
            .distinct()
        )
        least = large.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("m"))
        small = large.join(least, F.col("u") == F.col("k")).select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")
        )
        now = saved(small.where("u != v").distinct())
    nodes = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
