"""Journal reading, archiving, replay and metric upserts.

Stateful jobs write into a new folder under the shared checkpoint root
(``spark.checkpoint.dir``) unless a target folder is given, and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.functions.columns import conform, ts_lit
from kasbook.functions.frames import saved
from kasbook.operators import ledger, rollups
from kasbook.schemas import SHOP_ENTRY
from kasbook.session import run_folder
from kasbook.sources import journal, tables
from kasbook.sources.store import Archive, KeyedStore, read_marker, write_marker
from kasbook.sources.tables import Sources

ARCHIVED_ENTRY = SHOP_ENTRY + ", batch_no bigint"
UPSERTED_METRIC = (
    "day date, team_id bigint, account string, debit decimal(28,2), credit decimal(28,2), "
    "balance decimal(28,2), version bigint"
)

PERIODIC_EXPORT = (
    "tick int, metric string, metric_key string, debit decimal(28,2), credit decimal(28,2), balance decimal(28,2)"
)


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shop_orders table in its declared schema, checked before reading."""
    return tables.source_scan(spark, source_dir, "shop_orders")


def incremental_scan(spark: SparkSession, source_dir: str, cursor: int = 0,
                     limit: int = settings.JOURNAL_POLL_ROWS) -> DataFrame:
    """The next journal batch after ``cursor`` and the cursor that follows it."""
    return conform(journal.incremental_scan(Sources(spark, source_dir).journal_entries, cursor, limit),
                   journal.INCREMENTAL_SCAN)


def journal_catch_up(spark: SparkSession, source_dir: str, cursor: int = 0,
                     limit: int = settings.JOURNAL_POLL_ROWS) -> DataFrame:
    """Every poll from ``cursor`` until the journal is exhausted, one row per batch."""
    return conform(journal.journal_catch_up(Sources(spark, source_dir).journal_entries, cursor, limit),
                   journal.CATCH_UP)


def enriched_batches(src: Sources, numbered: DataFrame) -> DataFrame:
    """Numbered journal polls, each entry enriched with its account and shop."""
    entries = numbered.select(*src.journal_entries.columns, F.col("batch_no").cast("bigint").alias("batch_no"))
    enriched = ledger.enrich_journal_entries(entries, src.ledger_transactions, src.ledger_accounts,
                                             keep=("batch_no",))
    return ledger.attach_shop(enriched, src.transaction_shops, keep=("batch_no",))


def last_poll(batches: DataFrame) -> tuple[int, int]:
    """Number and greatest entry id of the last of the numbered polls; (0, 0) without rows."""
    last = batches.agg(F.max(F.struct("batch_no", "id")).alias("last")).collect()[0]["last"]
    return (int(last["batch_no"]), int(last["id"])) if last else (0, 0)


def archive_batches(spark: SparkSession, source_dir: str, archive_dir: str | None = None,
                    up_to_batch: int | None = None) -> DataFrame:
    """Archive every enriched journal batch (or those up to ``up_to_batch``), then
    return the archive read back."""
    src = Sources(spark, source_dir)
    archive = Archive(spark, archive_dir or run_folder(spark, "journal_archive"))
    numbered = journal.number_batches(src.journal_entries)
    if up_to_batch is not None:
        numbered = numbered.where(F.col("batch_no") <= F.lit(up_to_batch))
    last_batch, last_id = last_poll(numbered)
    if last_batch:
        archive.append(enriched_batches(src, numbered), last_batch, last_id)
    if not archive.exists():
        return spark.createDataFrame([], ARCHIVED_ENTRY)
    return conform(archive.read(), ARCHIVED_ENTRY)


def replay(archive: Archive, src: Sources) -> tuple[DataFrame, int]:
    """Archived rows as stored plus live entries past the archived cursor, enriched.

    Returns the rows and the cursor restored from the archive.
    """
    cursor = archive.cursor()
    if archive.exists():
        archived = conform(archive.read(), SHOP_ENTRY)
    else:
        archived = src.spark.createDataFrame([], SHOP_ENTRY)
    live = src.journal_entries.where(F.col("id") > F.lit(cursor))
    enriched = ledger.attach_shop(
        ledger.enrich_journal_entries(live, src.ledger_transactions, src.ledger_accounts),
        src.transaction_shops,
    )
    return archived.unionByName(enriched), cursor


def replay_archive(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Archive the first half of the journal polls, then replay it and continue live.

    Returns the replayed and live entries.  ``daily_team_account`` is recomputed from them and
    written beside the archive under ``target``.
    """
    src = Sources(spark, source_dir)
    target = target or run_folder(spark, "journal_replay")
    polls, _ = last_poll(journal.number_batches(src.journal_entries))
    archive_batches(spark, source_dir, f"{target}/archive", up_to_batch=(polls + 1) // 2)
    replayed, _ = replay(Archive(spark, f"{target}/archive"), src)
    replayed.write.parquet(f"{target}/entries")
    entries = spark.read.schema(replayed.schema).parquet(f"{target}/entries")
    known = ledger.measure_columns(entries.where(F.col("account_key").isNotNull()))
    ledger.daily_team_account(known).write.parquet(f"{target}/daily_team_account")
    return entries


def numbered_entries(src: Sources, cursor: int = 0, limit: int = settings.JOURNAL_POLL_ROWS) -> DataFrame:
    """Distinct journal entries past ``cursor`` with the number of their poll."""
    return saved(journal.number_batches(src.journal_entries, cursor, limit).select(
        *src.journal_entries.columns, "batch_no"), "numbered_entries")


def upsert_metrics(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the daily team account metric poll by poll; return the stored table.

    A poll rewrites a row only if it changed one of its values; ``version`` is the greatest
    entry id read by then.  All polls of a run share one folder, which a retried run replaces, and
    the stored table keeps the greatest version per key.
    """
    src = Sources(spark, source_dir)
    store = KeyedStore(spark, store_dir or run_folder(spark, "daily_team_account"), ["day", "team_id", "account"],
                       version="version")
    numbered = numbered_entries(src)
    versions = numbered.groupBy("batch_no").agg(F.max("id").alias("version"))
    entries = ledger.metric_entries(numbered, src.ledger_transactions, src.ledger_accounts, keep=("batch_no",))
    keys = ["day", "owner_id", "account"]
    changes = rollups.changes_by_poll(rollups.sums_by_poll(entries, ("daily_team_account",)), keys)
    store.upsert(conform(changes.join(versions, "batch_no").withColumnRenamed("owner_id", "team_id"), UPSERTED_METRIC), 1)
    return conform(store.current(), UPSERTED_METRIC)


def periodic_metric_export(spark: SparkSession, source_dir: str, limit: int = settings.JOURNAL_POLL_ROWS,
                           target: str | None = None, ticks: int | None = None) -> DataFrame:
    """Export after each journal poll the metric rows that it changed; return all exports so far.

    A run goes on after the last exported tick in ``target``: it starts from the last exported
    values and reads only later entries.  ``ticks`` stops it after so many polls.
    """
    src = Sources(spark, source_dir)
    target = target or run_folder(spark, "periodic_exports")
    store = KeyedStore(spark, f"{target}/statistics", ["metric", "metric_key"], version="tick")
    position = read_marker(spark, f"{target}/_position") or {"tick": 0, "cursor": 0}
    done = position["tick"]
    numbered = numbered_entries(src, position["cursor"], limit)
    if ticks is not None:
        numbered = numbered.where(F.col("batch_no") <= F.lit(ticks))
    polls, last_id = last_poll(numbered)
    if polls:
        entries = ledger.metric_entries(numbered, src.ledger_transactions, src.ledger_accounts, keep=("batch_no",))
        measures = ["batch_no", "debit", "credit", "side", "id"]
        sums = rollups.sums_by_poll(entries).select(*rollups.exported_name_and_key(), *measures)
        if done:
            # The values before the first new poll count as a poll of their own, number 0.
            exported = store.current().withColumn("batch_no", F.lit(0)).select("metric", "metric_key", *measures)
            sums = exported.unionByName(sums)
        changes = rollups.changes_by_poll(sums, ["metric", "metric_key"]).where(F.col("batch_no") > 0)
        tick = (F.col("batch_no") + F.lit(done)).cast("int").alias("tick")
        store.upsert(changes.select(tick, "metric", "metric_key", "debit", "credit", "balance", "side", "id"), done + polls)
        write_marker(spark, f"{target}/_position", {"tick": done + polls, "cursor": last_id})
    if not store.exists():
        return spark.createDataFrame([], PERIODIC_EXPORT)
    return conform(store.stored(), PERIODIC_EXPORT)


EXPORT_METRICS = (
    settings.DAY_TEAM_ACCOUNT_PREFIX, settings.DAY_TEAM_ACCOUNT_TOTEAM_PREFIX, settings.TEAM_ACCOUNT_PREFIX,
)


def export_changed_metrics(spark: SparkSession, rows: DataFrame, stats_dir: str, since, batch_id: int) -> DataFrame:
    """Upsert changed metric rows into one statistics table per metric; return them."""
    changed = saved(ledger.changed_metrics(rows, since), "changed_metrics")
    exported = None
    for metric in EXPORT_METRICS:
        store = KeyedStore(spark, f"{stats_dir}/{metric}", ["metric_key"])
        store.upsert(changed.where(F.col("metric") == F.lit(metric)), batch_id)
        current = conform(store.current(), ledger.CHANGED_METRICS)
        exported = current if exported is None else exported.unionByName(current)
    return exported


def ledger_snapshot_export(spark: SparkSession, source_dir: str, since=settings.EXPORT_SINCE,
                           stats_dir: str | None = None) -> DataFrame:
    """On-demand export of metric rows changed since ``since`` into the statistics tables."""
    src = Sources(spark, source_dir)
    rows = ledger.metric_entries(src.journal_entries, src.ledger_transactions, src.ledger_accounts)
    target = stats_dir or run_folder(spark, "statistics")
    exported = export_changed_metrics(spark, rows, target, since, batch_id=1)
    return exported.where(F.col("updated_at") > ts_lit(since))


def journal_entry_quarantine(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write failing entries, clean entries and the metric of the clean ones; return the quarantine.

    The tables ``quarantine``, ``clean_entries`` and ``daily_team_account`` lie under ``target``.
    """
    src = Sources(spark, source_dir)
    target = target or run_folder(spark, "journal_validation")
    checked = saved(ledger.entry_reasons(src.journal_entries, src.ledger_transactions, src.ledger_accounts),
                    "checked_entries")
    quarantine = conform(checked.where(F.size("reasons") > 0), ledger.JOURNAL_ENTRY_QUARANTINE)
    quarantine.write.parquet(f"{target}/quarantine")
    checked.where(F.size("reasons") == 0).select(*src.journal_entries.columns).write.parquet(f"{target}/clean_entries")
    clean = spark.read.schema(src.journal_entries.schema).parquet(f"{target}/clean_entries")
    rows = ledger.metric_entries(clean, src.ledger_transactions, src.ledger_accounts)
    ledger.daily_team_account(rows).write.parquet(f"{target}/daily_team_account")
    return spark.read.schema(quarantine.schema).parquet(f"{target}/quarantine")
