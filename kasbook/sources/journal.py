"""Incremental reading of an append-only table by id cursor.

The journal is polled by id: a batch is the ``limit`` smallest distinct ids above
the cursor, and the next cursor is the greatest id in the batch.  Rows committed
later with an id at or below the cursor are never read, so the source must be
append-only in id order.

For a bulk catch-up the batches do not have to be read one by one:
:func:`number_batches` gives every distinct id its batch number in one distributed
pass, which yields exactly the batches that successive polls would return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.functions.frames import number_rows

INCREMENTAL_SCAN = (
    "id bigint, transaction_id bigint, team_id bigint, account_id bigint, entry_time timestamp, "
    "debit decimal(18,2), credit decimal(18,2), next_cursor bigint"
)
CATCH_UP = "batch_no int, first_id bigint, last_id bigint, row_count bigint"


def incremental_scan(rows: DataFrame, cursor: int = 0,
                     limit: int = settings.JOURNAL_POLL_ROWS, key: str = "id") -> DataFrame:
    """The next batch after ``cursor``: the ``limit`` smallest distinct keys, with
    ``next_cursor`` (the greatest key in the batch) on every row.

    The cursor filter reaches the Parquet scan, and the smallest ``n`` rows are taken
    with a per-task top-k instead of a shuffle of everything above the cursor.  Copies
    share their key, so the first ``n`` rows hold the smallest distinct keys; ``n``
    starts at ``limit`` and doubles only while copies leave fewer than ``limit``
    distinct keys and more rows remain.
    """
    after = rows.where(F.col(key) > F.lit(cursor))
    n = limit
    while True:
        head = after.orderBy(key).limit(n)
        seen = head.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("keys")).collect()[0]
        if seen["keys"] >= limit or seen["rows"] < n:
            break
        n *= 2
    batch = head.dropDuplicates([key]).orderBy(key).limit(limit)
    # The window spans one bounded batch of at most ``limit`` rows.
    whole_batch = Window.partitionBy(F.lit(0))
    return batch.withColumn("next_cursor", F.max(key).over(whole_batch))


def number_batches(rows: DataFrame, cursor: int = 0, limit: int = settings.JOURNAL_POLL_ROWS,
                   key: str = "id") -> DataFrame:
    """Distinct rows above ``cursor`` with ``position`` (1-based rank of the key) and
    ``batch_no`` (1-based poll number at ``limit`` rows per poll)."""
    after = rows.where(F.col(key) > F.lit(cursor))
    # Copies are removed before the numbering, so the numbers count distinct keys.
    numbered = number_rows(after.distinct(), [key], "position")
    return numbered.withColumn("batch_no", F.expr(f"CAST(position DIV {int(limit)} + 1 AS INT)")).withColumn(
        "position", F.col("position") + 1)


def journal_catch_up(rows: DataFrame, cursor: int = 0, limit: int = settings.JOURNAL_POLL_ROWS,
                     key: str = "id") -> DataFrame:
    """One row per non-empty poll from ``cursor``: batch number, first and last key, size."""
    numbered = number_batches(rows, cursor, limit, key)
    batches = numbered.groupBy("batch_no").agg(
        F.min(key).alias("first_id"), F.max(key).alias("last_id"), F.count(F.lit(1)).alias("row_count")
    )
    return batches.select("batch_no", "first_id", "last_id", "row_count").orderBy("batch_no")
