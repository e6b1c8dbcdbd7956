"""Version history of a captured table: every state of each row with its time span.

A version starts at an insert or update and ends at the row's next event or at the next
truncate of the table.  Both that end and the values of unchanged cells come from other
events of the same row.  As in the as-of lookup, the log is cut into buckets of log
positions: windows run inside one row's bucket, and a small table of one entry per row
and bucket carries values and ends across buckets.  A row that changes all the time is
thus spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kasbook.operators.asof import DEFAULT_BUCKET_WIDTH, asof_latest
from kasbook.operators.cdc import with_definition


def truncations(messages: DataFrame, relations: DataFrame, table: str) -> DataFrame:
    """``lsn`` and ``at`` (commit time) of the truncate messages of ``table``."""
    truncates = messages.where(F.col("kind") == F.lit("truncate")).select("lsn", "relation_id", "commit_time")
    named = with_definition(truncates.distinct(), relations)
    return named.where(F.col("definition.table") == F.lit(table)).select("lsn", F.col("commit_time").alias("at"))


def row_versions(events: DataFrame, cuts: DataFrame, key: str, columns: tuple[str, ...],
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per insert or update of ``events``: its values, log position and time span.

    ``events`` has the columns of ``cdc_decode`` with ``keep_presence`` and ``at``, the
    commit time; ``cuts`` comes from :func:`truncations`.  Returned: ``key``,
    ``columns``, ``from_lsn``, ``valid_from`` and ``valid_to`` (NULL while current).
    """
    # The next truncate is the latest one before the event when the log is read backwards.
    backwards = (-F.col("lsn")).alias("_back")
    table = F.lit(0).alias("_table")
    ahead = cuts.select(table, backwards, F.struct("lsn", "at").alias("_end"))
    rows = asof_latest(events.select("*", table, backwards), ahead, by="_table", order="_back", value="_end",
                       out="_cut", bucket_width=bucket_width)

    is_delete = F.col("mod_type") == F.lit("delete")
    values = [c for c in columns if c != key]
    # What an event says about a column: its value, or NULL after a delete.  It holds for
    # later events only while they have the same next truncate.
    says = [F.when(is_delete | F.col(f"_has_{c}"), F.struct(
        F.col("lsn"), F.col("_cut.lsn").alias("cut"), F.when(~is_delete, F.col(c)).alias("value"))).alias(f"_says_{c}")
        for c in values]
    rows = rows.select(
        key, "lsn", "at", "mod_type", "_cut", F.struct("lsn", "at").alias("_start"), *says,
        F.floor(F.col("lsn") / F.lit(bucket_width)).alias("_bucket"))

    buckets = rows.groupBy(key, "_bucket").agg(
        F.min("_start").alias("_first"), *[F.max(f"_says_{c}").alias(f"_last_{c}") for c in values])
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(
        F.col(key).alias("_key"), F.col("_bucket").alias("_of"), F.lead("_first").over(by_bucket).alias("_later"),
        *[F.max(f"_last_{c}").over(before).alias(f"_carried_{c}") for c in values])

    inside = Window.partitionBy(key, "_bucket").orderBy("lsn")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = rows.select(
        key, "lsn", "at", "mod_type", "_cut", "_bucket", F.lead("_start").over(inside).alias("_next"),
        *[F.max(f"_says_{c}").over(so_far).alias(f"_says_{c}") for c in values])
    joined = known.join(
        carried, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_of")), "left")

    def value(name: str):
        said = F.coalesce(F.col(f"_says_{name}"), F.col(f"_carried_{name}"))
        return F.when(said["cut"].eqNullSafe(F.col("_cut.lsn")), said["value"]).alias(name)

    end = F.least(F.coalesce("_next", "_later"), F.col("_cut"))
    return joined.where(~is_delete).select(
        key, *[value(c) for c in values], F.col("lsn").alias("from_lsn"), F.col("at").alias("valid_from"),
        end["at"].alias("valid_to"))
