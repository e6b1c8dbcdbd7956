"""Change-data and inventory jobs over the landed change log and the audit table.

Each function takes the Spark session and the folder holding ``wal_messages``,
``wal_relations`` and ``inventory_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.operators import cdc, history, inventory, mirror
from kasbook.operators.compare import compare_tables
from kasbook.session import run_folder
from kasbook.sources.inventory_archive import InventoryArchive
from kasbook.sources.journal import incremental_scan
from kasbook.sources.tables import Sources
from kasbook.streaming.cdc import Replica

# Event time stamped on change events by the batch jobs: the extraction time of the
# log, 2026-03-01 00:00 UTC, in epoch microseconds.
BATCH_EVENT_TIME_US = 1_772_323_200_000_000


def change_events(src: Sources, event_time_us: int | None = BATCH_EVENT_TIME_US,
                  after_lsn: int | None = None) -> DataFrame:
    return cdc.cdc_normalize(src.wal_messages, src.wal_relations, event_time_us=event_time_us,
                             after_lsn=after_lsn)


def cdc_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named change events from the change log."""
    return change_events(Sources(spark, source_dir))


def cdc_route(spark: SparkSession, source_dir: str, tables=settings.CAPTURED_TABLES,
              after_lsn: int = 0) -> DataFrame:
    """order_timestamps change events past the resume position as JSON lines."""
    return cdc.cdc_route(change_events(Sources(spark, source_dir), after_lsn=after_lsn), tables, after_lsn)


def cdc_decode(spark: SparkSession, source_dir: str, table: str = "order_timestamps",
               fields: dict[str, str | None] | None = dict(cdc.ORDER_TIMESTAMPS_COLUMNS)) -> DataFrame:
    """Typed change events of a captured table; without ``fields``, with all columns it has."""
    src = Sources(spark, source_dir)
    return cdc.cdc_decode(change_events(src), cdc.table_columns(src.wal_relations, table, fields), table)


def inventory_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed inventory audit rows with quarantine reasons."""
    return inventory.inventory_changes(Sources(spark, source_dir).inventory_log)


def inventory_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock record per SKU."""
    return inventory.inventory_latest_state(inventory_changes(spark, source_dir))


def inventory_poll(spark: SparkSession, source_dir: str, cursor: int = 0,
                   limit: int = settings.INVENTORY_POLL_ROWS) -> DataFrame:
    """The next batch of typed inventory audit rows after ``cursor`` (by id)."""
    rows = incremental_scan(Sources(spark, source_dir).inventory_log, cursor, limit).drop("next_cursor")
    return inventory.inventory_changes(rows)


def inventory_archive_worker(spark: SparkSession, source_dir: str, limit: int = settings.INVENTORY_POLL_ROWS,
                             root: str | None = None) -> DataFrame:
    """Every stock audit row, archived by a worker that resumes from its archive in ``root``."""
    archive = InventoryArchive(spark, root or run_folder(spark, "inventory_archive"), limit)
    archive.catch_up(Sources(spark, source_dir).inventory_log)
    return archive.rows()


def cdc_orders_replica(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders table rebuilt from its change events and compared with ``shop_orders``."""
    src = Sources(spark, source_dir)
    # The order table itself keeps money with these digits.
    columns = cdc.table_columns(src.wal_relations, "orders", {
        "id": None, "team_id": None, "order_mp_id": None, "created_by_id": None, "created_at": None,
        "order_mp_total": "numeric(18,2)", "status": None, "is_partial": None, "is_order_fake": None})
    replica = Replica(spark, run_folder(spark, "orders_replica"), "orders", columns)
    replica.apply(cdc.cdc_normalize(src.order_wal_messages, src.wal_relations, event_time_us=BATCH_EVENT_TIME_US))
    return compare_tables(replica.table(), src.shop_orders, "id", replica.names)


def cdc_mirror_tables(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """A typed mirror of every captured table, written under ``target``; returned: all their rows as JSON.

    Tables and columns that the log newly defines are taken up as they come.
    """
    src = Sources(spark, source_dir)
    return mirror.mirror_tables(src.wal_messages, src.wal_relations, target or run_folder(spark, "mirrors"))


def shop_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each shop profile with the time span in which it held."""
    src = Sources(spark, source_dir)
    # The event time of these events is their commit time.
    events = cdc.cdc_normalize(src.wal_messages, src.wal_relations, event_time_us=F.unix_micros("commit_time"))
    profiles = events.where(F.col("source_metadata.table") == F.lit("shop_profiles"))
    columns = cdc.table_columns(src.wal_relations, "shop_profiles")
    decoded = cdc.cdc_decode(profiles, columns, table=None, keep_presence=True,
                             keep=(F.timestamp_micros("timestamp").alias("at"),))
    cuts = history.truncations(src.wal_messages, src.wal_relations, "shop_profiles")
    names = tuple(name for name, *_ in columns)
    return history.row_versions(decoded, cuts, "id", names)
