"""Stored tables that jobs update batch after batch: keyed upserts and the archive.

Parquet files cannot be updated in place, and a table cannot be overwritten while
it is read.  Both stores therefore write each batch under its own partition:

* :class:`KeyedStore` keeps rows keyed by dimension columns.  Batch ``n`` writes its
  changed rows under ``_batch=n``, so a retried batch replaces only its own rows.  The
  current table is, per key, the row with the greatest version (ties: the later batch); a
  row flagged ``_deleted`` removes its key.  Columns that follow from the key can split the
  batches into folders, so that looking up some keys reads only theirs.
  :meth:`KeyedStore.compact` starts a new generation folder from the current table, so
  reads and listings stay bounded however many batches a stream has written.
* :class:`Archive` appends enriched journal batches partitioned by ingest date; a
  batch number already archived is not written again.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"
DELETED_COLUMN = "_deleted"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON marker file (a completion marker or a saved position)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hadoop_path, True)
    try:
        out.write(bytearray(json.dumps(payload, default=str).encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a marker written by :func:`write_marker`; None when it does not exist."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    try:
        lines, line = [], reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        reader.close()
    return json.loads("\n".join(lines))


class KeyedStore:
    """Rows keyed by ``keys``; each batch's changed rows replace older rows of a key.

    ``parts`` names key columns by whose values each batch is split into folders.  A store
    with parts needs its ``schema`` (DDL), since an empty batch leaves no file to read it from.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str] | tuple[str, ...],
                 version: str | None = None, parts: tuple[str, ...] = (), schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.version = version
        self.parts = parts
        self.schema = schema

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def base(self) -> int:
        """The batch of the last compaction (0 when never compacted)."""
        marker = read_marker(self.spark, f"{self.path}/_current")
        return int(marker["batch"]) if marker else 0

    def _generation(self, base: int) -> str:
        return f"{self.path}/generation={base}"

    def upsert(self, rows: DataFrame, batch_id: int, deleted: bool = False) -> None:
        """Write ``rows`` as batch ``batch_id``; rewriting the same batch replaces it.

        A batch may hold several versions of a key if the store has a version column.
        """
        self._write(rows, self.base(), batch_id, deleted)

    def _write(self, rows: DataFrame, generation: int, batch_id: int, deleted: bool = False) -> None:
        staged = rows if DELETED_COLUMN in rows.columns else rows.withColumn(DELETED_COLUMN, F.lit(deleted))
        if self.parts:
            # One file for each folder, or several where a folder gets many rows.
            staged = staged.hint("rebalance", *self.parts)
        staged.write.mode("overwrite").partitionBy(*self.parts).parquet(
            f"{self._generation(generation)}/{BATCH_COLUMN}={int(batch_id)}")

    def stored(self, before: int | None = None, after: int | None = None, where: Column | None = None) -> DataFrame:
        """Stored rows with their batch: those of the last compaction and of each batch since.

        ``before`` and ``after`` bound the batches, and ``where`` chooses keys.
        """
        reader = self.spark.read
        if self.schema:
            reader = reader.schema(f"{self.schema}, {DELETED_COLUMN} boolean, {BATCH_COLUMN} int")
        rows = reader.parquet(self._generation(self.base()))
        if before is not None:
            rows = rows.where(F.col(BATCH_COLUMN) < F.lit(int(before)))
        if after is not None:
            rows = rows.where(F.col(BATCH_COLUMN) > F.lit(int(after)))
        return rows if where is None else rows.where(where)

    def current(self, where: Column | None = None) -> DataFrame:
        """Per key, the row with the greatest version (then batch), deleted keys removed.

        One aggregation per key with map-side partial aggregation.  ``where`` may only name key
        columns; on columns in ``parts`` it leaves out whole folders.
        """
        return self.latest(self.stored(where=where))

    def current_before(self, batch_id: int, where: Column | None = None) -> DataFrame:
        """The table as it stood before batch ``batch_id`` was written."""
        return self.latest(self.stored(before=batch_id, where=where))

    def latest(self, stored: DataFrame) -> DataFrame:
        """The last row of each key among ``stored`` rows."""
        values = [c for c in stored.columns if c not in self.keys and c not in (BATCH_COLUMN,)]
        order = ([self.version] if self.version else []) + [BATCH_COLUMN]
        ranked = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          *[F.col(c) for c in values])
        latest = stored.groupBy(*self.keys).agg(F.max(ranked).alias("_latest"))
        current = latest.select(*self.keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
        return current.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)

    def compact(self, batch_id: int) -> None:
        """Start a new generation from the table as of ``batch_id``, the last batch written.

        The generation has its own folder and a marker moves to it afterwards, so a crash
        during compaction leaves the previous one in force.
        """
        if batch_id <= self.base():
            return
        self._write(self.current_before(batch_id + 1), batch_id, batch_id)
        write_marker(self.spark, f"{self.path}/_current", {"batch": int(batch_id)})


class Archive:
    """Append-only archive of enriched journal batches, partitioned by ingest date.

    Each append writes one folder ``ingest_date=<day>/after_batch=<last batch before>`` (so
    an empty batch still leaves a file with the schema), then saves the last archived
    batch and the journal cursor in a marker.  Batches up to the saved batch are never
    written again, so retries and restarts add no copies.  An append that was cut short is
    not read, and the next one writes its folder anew, whatever has arrived since.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._state = f"{self.path}/_archived"

    def exists(self) -> bool:
        return self.last_batch() > 0

    def state(self) -> dict:
        return read_marker(self.spark, self._state) or {"batch": 0, "cursor": 0}

    def last_batch(self) -> int:
        return int(self.state()["batch"])

    def append(self, batches: DataFrame, last: int, cursor: int,
               ingest_date: date | None = None) -> int:
        """Append the batches up to ``last`` (rows carry ``batch_no``) read up to ``cursor``.

        Returns the last archived batch number.
        """
        state = self.state()
        done = int(state["batch"])
        if last <= done:
            return done
        fresh = batches.where(F.col("batch_no") > F.lit(done))
        day = state.get("pending_day")
        if day is None:
            day = (ingest_date or date.today()).isoformat()
            write_marker(self.spark, self._state, {**state, "pending_day": day})
        fresh.write.mode("overwrite").parquet(f"{self.path}/ingest_date={day}/after_batch={done}")
        write_marker(self.spark, self._state, {"batch": int(last), "cursor": int(cursor)})
        return last

    def read(self, after_batch: int | None = None) -> DataFrame:
        """The archived rows as stored, without the folder partition columns.

        With ``after_batch``, the last batch of an earlier append, only the folders of
        later appends are read.
        """
        appended = F.col("after_batch").cast("bigint")
        rows = self.spark.read.parquet(self.path).where(appended < F.lit(self.last_batch()))
        if after_batch is not None:
            rows = rows.where(appended >= F.lit(after_batch))
        return rows.drop("ingest_date", "after_batch")

    def cursor(self) -> int:
        """The journal id cursor after the last archived batch (0 for an empty archive)."""
        return int(self.state()["cursor"])
