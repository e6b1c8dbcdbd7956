"""Publish a named set of result tables, each replaced whole, with a completion marker.

Spark cannot commit several tables in one transaction.  Instead every run writes its
tables into a folder of its own, all with the same ``sync_at`` and in dependency order
(later tables read the files of earlier ones, so no result is computed twice).  The
marker that names the run's folder is written last: until then readers see the whole
previous set, also when a run fails halfway.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook.sources.store import read_marker, write_marker

MARKER = "_PUBLISHED"


def _normalized(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:"):]
    if "://" in path:
        return path.rstrip("/")
    return os.path.realpath(path)


def refuse_source_namespace(target: str, source: str) -> None:
    """Fail before writing when the target namespace is the sources' namespace."""
    if _normalized(target) == _normalized(source):
        raise ValueError(f"refusing to publish into the source namespace {source}")


def published_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Table ``name`` of the set that was last published whole under ``target``."""
    marker = read_marker(spark, f"{target.rstrip('/')}/{MARKER}")
    if marker is None:
        raise FileNotFoundError(f"no published tables in {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/{marker['folder']}/{name}")


def publish_tables(spark: SparkSession, builders: list[tuple[str, Callable[[], DataFrame]]],
                   target: str | None, source_namespace: str, sync_at: datetime,
                   on_written: Callable[[str, DataFrame], None] | None = None,
                   temporary: bool = False) -> DataFrame:
    """Replace every table of ``builders`` under ``target`` and return the row counts.

    ``builders`` lists (table name, function building its DataFrame) in dependency
    order.  After a table is written, ``on_written`` receives its name and the table
    read back, so later builders can read the written files.  With ``temporary`` (or
    no target) the tables become session temporary views instead of files.
    """
    if temporary or target is None:
        counts = []
        for name, build in builders:
            frame = build()
            frame.createOrReplaceTempView(name)
            if on_written is not None:
                on_written(name, frame)
            counts.append((name, frame.count()))
        return spark.createDataFrame(counts, "table_name string, row_count bigint")
    refuse_source_namespace(target, source_namespace)
    counts, folder = None, f"run-{uuid.uuid4().hex}"
    for name, build in builders:
        path = f"{target.rstrip('/')}/{folder}/{name}"
        build().write.parquet(path)
        written = spark.read.parquet(path)
        if on_written is not None:
            on_written(name, written)
        # Row counts are read from the written files only when the result is used.
        count = written.groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
        counts = count if counts is None else counts.unionByName(count)
    write_marker(spark, f"{target.rstrip('/')}/{MARKER}", {
        "folder": folder, "sync_at": sync_at.isoformat(), "tables": [name for name, _ in builders],
    })
    return counts
