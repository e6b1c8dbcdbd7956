"""The ledger metric stream and the polling ledger worker.

Both feed :class:`~kasbook.streaming.ledger.LedgerState` one batch at a time:

* :func:`start_ledger_stream` reads journal entries with Structured Streaming, drops
  repeated ids with streaming de-duplication (state in the checkpoint, so repeats are
  dropped across micro-batches and restarts), archives each micro-batch, and folds
  the archived batch into the stored metric tables in ``foreachBatch``.  There is no
  watermark: an entry is never too late.
* :class:`LedgerWorker` polls the journal by id cursor, enriches and archives each
  poll before any metric reads it, folds archived polls into the metric tables, and
  exports changed metrics on a timer.  At start it replays archived polls that the
  metric tables have not absorbed, and resumes polling after the archived cursor.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kasbook import settings
from kasbook.functions.columns import conform, ts_lit
from kasbook.operators import ledger
from kasbook.operators.rollups import EXPORTED, exported_name_and_key
from kasbook.schemas import SOURCE_SCHEMAS
from kasbook.sources import journal
from kasbook.sources.store import Archive, KeyedStore, read_marker, write_marker
from kasbook.streaming.ledger import LedgerState

def journal_stream(spark: SparkSession, folder: str, file_glob: str = "journal_entries*.parquet",
                   files_per_trigger: int | None = None) -> DataFrame:
    """Journal entries arriving as Parquet files in ``folder``, read as a stream."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["journal_entries"]).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def start_ledger_stream(entries: DataFrame, state: LedgerState, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that keeps ``state`` current from journal entries."""
    archive = Archive(state.spark, f"{state.root}/archive")

    def fold(batch: DataFrame, epoch: int) -> None:
        batch_id = epoch + 1
        if batch_id <= state.last_applied():
            return
        enriched = ledger.attach_shop(
            ledger.enrich_journal_entries(batch, state.transactions, state.accounts, state.cutoff),
            state.transaction_shops,
        ).withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        # The micro-batch is archived before any metric reads it; the metrics read the
        # archived rows, which also cuts the lineage back to the stream.
        archive.append(enriched, batch_id, cursor=0)
        state.apply_enriched(archive.read(after_batch=state.last_applied()).drop("batch_no"), batch_id)

    writer = (entries.dropDuplicates(["id"]).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(fold))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


class LedgerWorker:
    """Continuous ledger worker over a journal table polled by id."""

    def __init__(self, spark: SparkSession, entries: DataFrame, state: LedgerState, root: str,
                 poll_rows: int = settings.JOURNAL_POLL_ROWS,
                 idle_wait: float = settings.JOURNAL_IDLE_WAIT_SECONDS,
                 export_every: float = 60.0):
        self.spark = spark
        self.entries = entries
        self.state = state
        self.archive = Archive(spark, f"{root.rstrip('/')}/archive")
        self.statistics = KeyedStore(spark, f"{root.rstrip('/')}/statistics", ["metric_key"])
        self._exported = f"{root.rstrip('/')}/_exported"
        self.poll_rows = poll_rows
        self.idle_wait = idle_wait
        self.export_every = export_every
        self._last_export = 0.0

    def replay(self) -> int:
        """Fold archived polls not yet in the metric tables; return the restored cursor."""
        self._fold_pending()
        return self.archive.cursor()

    def _fold_pending(self) -> None:
        archived, applied = self.archive.last_batch(), self.state.last_applied()
        if archived > applied:
            pending = self.archive.read(after_batch=applied).where(F.col("batch_no") <= F.lit(archived))
            self.state.apply_enriched(pending.drop("batch_no"), archived)

    def poll(self, cursor: int, polls: int | None = None) -> tuple[int, int]:
        """Archive what lies past ``cursor``, at most ``polls`` polls; return their number and
        the next cursor.

        The backlog is numbered, enriched and archived in one pass, however many polls it takes.
        """
        numbered = journal.number_batches(self.entries, cursor, self.poll_rows)
        if polls is not None:
            numbered = numbered.where(F.col("batch_no") <= F.lit(polls))
        last = numbered.agg(F.max(F.struct("batch_no", "id")).alias("last")).collect()[0]["last"]
        if last is None:
            return 0, cursor
        done, keep = self.archive.last_batch(), ("batch_no",)
        entries = numbered.select(
            *self.entries.columns, (F.col("batch_no").cast("bigint") + F.lit(done)).alias("batch_no"))
        enriched = ledger.attach_shop(
            ledger.enrich_journal_entries(entries, self.state.transactions, self.state.accounts, self.state.cutoff,
                                          keep=keep),
            self.state.transaction_shops, keep=keep)
        self.archive.append(enriched, done + last["batch_no"], last["id"])
        return last["batch_no"], last["id"]

    def exported(self) -> DataFrame:
        """The statistics table: the last exported values of every metric row."""
        if not self.statistics.exists():
            return self.spark.createDataFrame([], ledger.CHANGED_METRICS)
        return conform(self.statistics.current(), ledger.CHANGED_METRICS)

    def export_changes(self, batch_id: int) -> None:
        """Upsert metric rows that changed since the last export into the statistics table.

        Only the metric rows written since then are read, and none if there was no new batch.
        """
        marker = read_marker(self.spark, self._exported)
        done = int(marker["batch"]) if marker else 0
        if batch_id <= done:
            return
        rows = self.state.changed_since(done, tuple(EXPORTED)).where(
            F.col("transaction_created") > ts_lit(settings.EXPORT_SINCE))
        keyed = rows.select(*exported_name_and_key(), "debit", "credit", "balance",
                            F.col("transaction_created").alias("updated_at"))
        self.statistics.upsert(conform(keyed, ledger.CHANGED_METRICS), batch_id)
        write_marker(self.spark, self._exported, {"batch": int(batch_id)})

    def run(self, stop_when_idle: bool = True, max_polls: int | None = None) -> None:
        """Replay, then poll until idle (or forever, waiting ``idle_wait`` when idle)."""
        cursor = self.replay()
        self._last_export = time.monotonic()
        polls = 0
        while max_polls is None or polls < max_polls:
            taken, cursor = self.poll(cursor, None if max_polls is None else max_polls - polls)
            polls += taken
            self._fold_pending()
            idle = taken == 0
            if time.monotonic() - self._last_export >= self.export_every or (idle and stop_when_idle):
                self.export_changes(self.state.last_applied())
                self._last_export = time.monotonic()
            if idle and stop_when_idle:
                break
            if idle:
                time.sleep(self.idle_wait)
