"""Read source tables into their declared schemas.

A source is a folder that holds a Parquet dataset for each table
(``<folder>/<table>.parquet``), or a function that takes a table's name and returns its
rows, such as :class:`DatabaseTables`.  Reading checks the stored schema against the
declared one before any row is read, then casts to the declared types.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kasbook.functions.columns import conform, split_ddl
from kasbook.functions.frames import saved
from kasbook.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it in an incompatible type."""


# Stored types that read losslessly into a declared type.
_COMPATIBLE = {
    "bigint": {"bigint", "int", "smallint", "tinyint"},
    "int": {"int", "smallint", "tinyint"},
    "timestamp": {"timestamp", "timestamp_ntz"},
    "double": {"double", "float", "bigint", "int"},
}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def _check(table: str, stored: T.StructType, declared: list[tuple[str, str]]) -> None:
    found = {f.name: f.dataType.simpleString() for f in stored.fields}
    problems = []
    for name, dtype in declared:
        have = found.get(name)
        if have is None:
            problems.append(f"missing column {name}")
        elif have != dtype and have not in _COMPATIBLE.get(dtype, ()):
            problems.append(f"column {name} is {have}, declared {dtype}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


# Stored schemas already checked, by (path, modification time): a table read again
# skips reading Parquet footers for schema inference.
_checked: dict[tuple[str, int], dict[str, str]] = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hadoop_path).getModificationTime())


Source = str | Callable[[str], DataFrame]


def read_source(spark: SparkSession, source: Source, table: str, ddl: str | None = None) -> DataFrame:
    """Read ``table`` from ``source`` into its declared schema (``ddl`` or the package's)."""
    ddl = ddl or SOURCE_SCHEMAS[table]
    declared = split_ddl(ddl)
    if callable(source):
        df = source(table)
        _check(table, df.schema, declared)
        return conform(df, ddl)
    path = table_path(source, table)
    key = (path, _modified(spark, path))
    stored = _checked.get(key)
    if stored is not None:
        ddl_stored = ", ".join(f"`{n}` {stored[n]}" for n, _ in declared)
        df = spark.read.schema(ddl_stored).parquet(path)
    else:
        df = spark.read.parquet(path)
        _check(table, df.schema, declared)
        stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        _checked[key] = stored
    if df.columns == [n for n, _ in declared] and all(stored[n] == t for n, t in declared):
        return df
    # Zone-less timestamps are read as wall-clock times of the session zone (UTC in
    # kasbook sessions).
    return df.selectExpr(*[f"CAST(`{n}` AS {t}) AS `{n}`" for n, t in declared])


def source_scan(spark: SparkSession, source: Source, table: str = "shop_orders") -> DataFrame:
    """Every stored row of a source table, in its declared columns and types."""
    return read_source(spark, source, table)


class Sources:
    """Lazily read tables of one source, each read once per instance."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_source(self.spark, self.source, table)
        return self._frames[table]

    def snapshot(self, *tables: str) -> Sources:
        """These sources with ``tables`` copied once, so that every result sees the same rows."""
        for table in tables:
            self._frames[table] = saved(self[table], f"snapshot_{table}")
        return self

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SOURCE_SCHEMAS:
            raise AttributeError(table)
        return self[table]


class DatabaseTables:
    """Source tables of a database, each read in parallel ranges of its first column.

    ``fetch(relation, conditions)`` returns the rows of a table or subquery, one partition for
    each SQL condition (all rows if there is none).  The first range takes rows without a key
    and the outer ranges have no end, so rows that arrive after the key range was read count.
    """

    def __init__(self, fetch: Callable[[str, list[str] | None], DataFrame], partitions: int = 64):
        self.fetch = fetch
        self.partitions = partitions

    def __call__(self, table: str) -> DataFrame:
        key = split_ddl(SOURCE_SCHEMAS[table])[0][0]
        low, high = self.fetch(f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) bounds", None).collect()[0]
        if low is None:
            return self.fetch(table, None)
        parts = min(self.partitions, int(high) - int(low) + 1)
        cuts = [int(low) + (int(high) - int(low) + 1) * n // parts for n in range(1, parts)]
        conditions = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(cuts, cuts[1:])]
        if cuts:
            conditions = [f"{key} < {cuts[0]} OR {key} IS NULL", *conditions, f"{key} >= {cuts[-1]}"]
        return self.fetch(table, conditions or None)


def jdbc_tables(spark: SparkSession, url: str, partitions: int = 64, properties: dict | None = None) -> DatabaseTables:
    """Source tables read over JDBC; ``properties`` hold the driver, the login and the fetch size."""
    def fetch(relation: str, conditions: list[str] | None) -> DataFrame:
        return spark.read.jdbc(url, relation, predicates=conditions, properties=dict(properties or {}))

    return DatabaseTables(fetch, partitions)
