"""DataFrame helpers: de-duplication of copied rows, written results, row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kasbook.session import run_folder


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep one of each set of copied rows.

    Source rows equal in their id are whole copies, so ``distinct`` over all columns
    drops them.  Spark removes copies inside each task before the shuffle (partial
    aggregation) and then spreads the distinct rows by all their columns, so even a
    group of copies holding a large share of the rows never lands in one task.
    """
    return df.distinct()


def with_keys(rows: DataFrame, keys: DataFrame, names: list[str]) -> DataFrame:
    """The rows whose ``names`` columns occur in ``keys``; NULL matches NULL."""
    wanted = keys.select(*[F.col(n).alias(f"_wanted_{n}") for n in names])
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"_wanted_{n}"))
    return rows.join(wanted, same, "left_semi")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then start from the written files, so a lost executor costs a re-read
    and not a recomputation, and a column that depends on the partitioning stays fixed.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, keys: list[str], column: str = "row_number") -> DataFrame:
    """Add gapless 0-based row numbers over the whole of ``df``, in the order of ``keys``.

    The rows are range partitioned, sorted in each partition and written.  A row's number
    is its place in its partition plus the sizes of the partitions before.  Only the
    partition sizes (one row each) pass through a single task.
    """
    place, part = F.col("_at").bitwiseAND((1 << 33) - 1), F.shiftright("_at", 33)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = saved(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered_rows")
    sizes = rows.groupBy(part.alias("_part")).agg((F.max(place) + 1).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    numbered = rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(column, F.col("_before") + place).drop("_part", "_before", "_at")
