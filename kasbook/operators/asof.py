"""As-of lookup: attach to each row the latest definition that precedes it.

For every row of ``left`` the lookup finds, among ``right`` rows with the same
``by`` key, the one with the greatest ``order`` value strictly below the left row's.

Spark has no as-of join, and a range join on ``by`` alone would compare each row
with every definition of its key.  Instead both sides are cut into buckets of
``order`` values:

* inside a bucket, the two sides are unioned and a running ``max`` over a window
  partitioned by (``by``, bucket) carries the latest definition forward;
* a row whose bucket holds no earlier definition takes the latest definition of
  any earlier bucket, found on the small table of per-bucket last definitions.

No partition holds more than one key's rows of one bucket, so a hot key is spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an order bucket.  For log positions this is 16 MiB of log per bucket.
DEFAULT_BUCKET_WIDTH = 1 << 24


def asof_latest(left: DataFrame, right: DataFrame, by: str, order: str, value: str,
                out: str, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                dedup_key: str | None = None) -> DataFrame:
    """``left`` with column ``out``: ``right.value`` of the latest earlier ``right`` row.

    ``right`` must be unique in (``by``, ``order``).  When ``dedup_key`` is given, left
    rows equal in it are whole copies and are kept once.  ``out`` is NULL when no
    earlier definition exists.
    """
    if dedup_key:
        # Copies are whole rows; they collapse inside each task before any shuffle.
        left = left.distinct()
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).cast("bigint")
    tagged_left = left.withColumn("_bucket", bucket).withColumn("_side", F.lit(0))
    defs = right.select(
        F.col(by), F.col(order).alias("_def_order"),
        F.struct(F.col(order).alias("order"), F.col(value).alias("value")).alias("_def"),
    ).withColumn("_bucket", F.floor(F.col("_def_order") / F.lit(bucket_width)).cast("bigint"))

    # Latest definition from any earlier bucket, per (by, bucket) that has left rows.
    per_bucket = defs.groupBy(by, "_bucket").agg(F.max("_def").alias("_bucket_last"))
    left_buckets = tagged_left.select(by, "_bucket").distinct().withColumn("_bucket_last", F.lit(None).cast(
        per_bucket.schema["_bucket_last"].dataType))
    earlier = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        per_bucket.unionByName(left_buckets)
        .groupBy(by, "_bucket").agg(F.max("_bucket_last").alias("_bucket_last"))
        .select(by, "_bucket", F.max("_bucket_last").over(earlier).alias("_carry"))
    )

    # Inside each bucket: definitions sort after rows at the same order value, so only
    # strictly earlier definitions reach a row.
    right_rows = defs.select(
        by, "_bucket", F.col("_def_order").alias(order), "_def", F.lit(1).alias("_side")
    )
    combined = tagged_left.unionByName(right_rows, allowMissingColumns=True)
    running = (
        Window.partitionBy(by, "_bucket").orderBy(F.col(order), F.col("_side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = combined.withColumn("_within", F.max("_def").over(running)).where(F.col("_side") == 0)
    joined = within.join(carry, [by, "_bucket"], "left")
    found = F.coalesce(F.col("_within"), F.col("_carry"))
    return joined.withColumn(out, found["value"]).drop("_bucket", "_side", "_def", "_within", "_carry")


MOST_ENTRIES_LOG2 = 24


def last_below(entries: Column, value: Column, field: str) -> Column:
    """The last of sorted array ``entries`` whose ``field`` is below ``value``; NULL if there is none.

    A binary search inside the row's own projection: each step, from large to small, moves on
    if the entry there is still below.
    """
    steps = F.array(*[F.lit(1 << k) for k in range(MOST_ENTRIES_LOG2, -1, -1)])
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(entries, at + step - 1)[field] < value, at + step).otherwise(at))
    return F.get(entries, place - 1)
