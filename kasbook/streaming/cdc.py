"""Change capture as a stream, and a replica table maintained from change events.

* :func:`start_capture` reads landed change messages as a stream.  Messages may arrive
  in any order and more than once: the stream remembers the log positions it has seen
  and passes each on once.  Each micro-batch is normalized against the relation
  definitions and the chosen tables' events are written as JSON lines under the batch's
  own folder; only then does the stream save which input it has read.  A restart goes on
  from there and rewrites the folder of a batch that was cut short.
* :class:`Replica` applies decoded change events in lsn order to a stored table and
  remembers the last applied lsn, so a run after a stop applies only later events
  and a replay of the same events changes nothing.  Each run must get the log up to
  some lsn whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kasbook import settings
from kasbook.functions.columns import conform
from kasbook.functions.frames import saved
from kasbook.operators import cdc
from kasbook.schemas import SOURCE_SCHEMAS
from kasbook.sources.store import KeyedStore, path_exists, read_marker, write_marker


def message_stream(spark: SparkSession, folder: str, file_glob: str = "wal_messages*.parquet",
                   files_per_trigger: int | None = None) -> DataFrame:
    """Change messages arriving as Parquet files in ``folder``, read as a stream."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["wal_messages"]).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


class Capture:
    """Emitted JSON lines and the stream's saved position under ``root``."""

    def __init__(self, spark: SparkSession, root: str, relations: DataFrame,
                 tables: tuple[str, ...] = settings.CAPTURED_TABLES, after_lsn: int = 0,
                 event_time_us: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.relations = relations
        self.tables = tables
        self.after_lsn = after_lsn
        self.event_time_us = event_time_us
        self._lines = f"{self.root}/lines"

    @property
    def checkpoint(self) -> str:
        """The stream's position, kept beside the lines so that both are always of one run."""
        return f"{self.root}/_checkpoint"

    def emit(self, messages: DataFrame, batch_id: int) -> None:
        """Write the lines of one micro-batch; the same batch again replaces its lines."""
        events = cdc.cdc_normalize(messages, self.relations, event_time_us=self.event_time_us,
                                   after_lsn=self.after_lsn)
        routed = cdc.cdc_route(events, self.tables, self.after_lsn)
        routed.write.mode("overwrite").parquet(f"{self._lines}/batch={batch_id}")

    def emitted(self) -> DataFrame:
        """Every emitted line (empty before the first micro-batch)."""
        if not path_exists(self.spark, self._lines):
            return self.spark.createDataFrame([], cdc.ROUTED_EVENT)
        return conform(self.spark.read.parquet(self._lines), cdc.ROUTED_EVENT)


def start_capture(messages: DataFrame, capture: Capture, available_now: bool = True) -> StreamingQuery:
    """Start the capture stream; each micro-batch goes through :meth:`Capture.emit`.

    Transaction marks carry no row, so they are left out before the seen positions are
    remembered.  That state holds one log position per row message (RocksDB).
    """
    silent = F.coalesce(F.col("kind"), F.lit("")).isin(*cdc.SILENT_KINDS)
    fresh = messages.where((F.col("lsn") > F.lit(capture.after_lsn)) & ~silent).dropDuplicates(["lsn"])
    writer = fresh.writeStream.option("checkpointLocation", capture.checkpoint).foreachBatch(capture.emit)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class Replica:
    """A table rebuilt from its change events, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, table: str = "order_timestamps",
                 columns: tuple[tuple[str, ...], ...] = cdc.ORDER_TIMESTAMPS_COLUMNS, key: str = "id"):
        self.spark = spark
        self.table_name = table
        self.root = root.rstrip("/")
        self.columns = columns
        self.names = tuple(name for name, *_ in columns)
        self.key = key
        self.store = KeyedStore(spark, f"{self.root}/rows", [key])
        self._position = f"{self.root}/_position"

    def position(self) -> dict:
        return read_marker(self.spark, self._position) or {"lsn": -1, "batch": 0}

    def ddl(self) -> str:
        return ", ".join(f"{n} {cdc.spark_type(t)}" for n, t, *_ in self.columns) + ", last_lsn bigint"

    def apply(self, events: DataFrame) -> int:
        """Apply change events (from :func:`cdc.cdc_normalize`) past the saved lsn."""
        position = self.position()
        # Decoded once: the last position, the touched keys and the new rows all read it.
        decoded = saved(cdc.cdc_decode(events, self.columns, table=self.table_name, keep_presence=True).where(
            F.col("lsn") > F.lit(position["lsn"])), "decoded_events")
        last = decoded.agg(F.max("lsn").alias("lsn")).collect()[0]["lsn"]
        if last is None:
            return position["batch"]
        batch_id = position["batch"] + 1
        touched = decoded.select(self.key).where(F.col(self.key).isNotNull()).distinct()
        changes = decoded
        if self.store.exists():
            stored = conform(self.store.current_before(batch_id), self.ddl()).join(touched, self.key, "left_semi")
            changes = cdc.replica_as_changes(stored, self.key, self.names).unionByName(
                decoded.select(*cdc.replica_as_changes(stored, self.key, self.names).columns))
        rows = cdc.apply_changes(changes, self.key, self.names)
        removed = touched.join(rows.select(self.key), self.key, "left_anti")
        tombstones = removed.select(
            self.key, *[F.lit(None).cast(rows.schema[n].dataType).alias(n) for n in self.names if n != self.key],
            F.lit(None).cast("bigint").alias("last_lsn"),
        )
        out = conform(rows, self.ddl()).withColumn("_deleted", F.lit(False)).unionByName(
            conform(tombstones, self.ddl()).withColumn("_deleted", F.lit(True)))
        self.store.upsert(out, batch_id)
        write_marker(self.spark, self._position, {"lsn": int(last), "batch": batch_id})
        return batch_id

    def table(self) -> DataFrame:
        if not self.store.exists():
            return self.spark.createDataFrame([], self.ddl())
        return conform(self.store.current(), self.ddl())
