"""The inventory worker: an archive of every stock audit row, kept current by polling.

Each append writes the rows after one cursor into the folder named for that cursor and
then saves the greatest id written.  An append that was cut short lies above the saved
id, so readers skip it, and the next run writes the same folder anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.schemas import SOURCE_SCHEMAS
from kasbook.functions.columns import conform
from kasbook.sources.journal import number_batches
from kasbook.sources.store import read_marker, write_marker

# Below every id, so that the first poll starts at the smallest one.
BEFORE_ALL = -(1 << 63)


class InventoryArchive:
    """Archived stock audit rows under ``root``, each with the number of its poll."""

    def __init__(self, spark: SparkSession, root: str, limit: int = settings.INVENTORY_POLL_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.limit = limit
        self._saved = f"{self.root}/_archived"

    def rows(self) -> DataFrame:
        """The archived audit rows, as they were in the source."""
        ddl = SOURCE_SCHEMAS["inventory_log"]
        marker = read_marker(self.spark, self._saved)
        if marker is None:
            return self.spark.createDataFrame([], ddl)
        archived = self.spark.read.schema(f"{ddl}, batch_no int").parquet(f"{self.root}/after=*")
        return conform(archived.where(F.col("id") <= F.lit(marker["last_id"])), ddl)

    def cursor(self) -> int:
        """The greatest archived id, from the archive itself."""
        last = self.rows().agg(F.max("id").alias("last")).collect()[0]["last"]
        return BEFORE_ALL if last is None else last

    def catch_up(self, log: DataFrame) -> int:
        """Archive what ``log`` holds past the cursor; return the new cursor.

        The whole backlog is numbered in one pass: each row gets the poll that brings it
        at ``limit`` distinct ids a poll, however long the worker was away.
        """
        cursor = self.cursor()
        while True:
            folder = f"{self.root}/after={cursor}"
            number_batches(log, cursor, self.limit).drop("position").write.mode("overwrite").parquet(folder)
            last = self.spark.read.parquet(folder).agg(F.max("id").alias("last")).collect()[0]["last"]
            if last is None:
                return cursor
            write_marker(self.spark, self._saved, {"last_id": last})
            cursor = last
