"""Connected components of large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasbook.functions.frames import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step: link the greater (or the other) neighbours of each node to the least one."""
    if large:
        sides = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                               F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e"))
        sides = sides.select("e.node", "e.other")
    else:
        sides = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    least = sides.groupBy("node").agg(F.min("other").alias("least"))
    joined = sides.join(least, "node").withColumn("least", F.least("node", "least"))
    if large:
        linked = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b"))
    return linked.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the edges ``a``, ``b``.

    Each step is written to the shared folder and read back.  The steps end when both kinds
    leave the edges as they are; each node then points to the least node it can reach.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = saved(ordered.where("a != b").distinct(), "components")
    state = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0]
        if tuple(mark) == state:
            break
        state = tuple(mark)
        current = saved(_star(_star(current, large=True), large=False), "components")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()
