"""Helpers for comparing Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

SOURCE_TABLES = (
    "shop_orders", "order_status_log", "ledger_accounts", "ledger_transactions", "journal_entries",
    "transaction_shops", "inventory_log", "wal_relations", "wal_messages",
    "lineitem", "orders", "part",
)


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SOURCE_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(value):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, Decimal):
        return ("n", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", str(Decimal(value).normalize()) if value != 0 else "0")
    if isinstance(value, float):
        return ("f", round(value, 6) if not math.isnan(value) else "nan")
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return ("m", tuple(sorted((k, norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(norm(v) for v in value))
    return ("s", str(value))


def _sort_key(row):
    return repr(row)


def spark_rows(df, ignore=()) -> tuple[list[str], list[tuple]]:
    cols = [c for c in df.columns if c not in ignore]
    return cols, [tuple(r[c] for c in cols) for r in df.select(cols).collect()]


def assert_same_rows(df, sql: str, folder: str, ignore=("sync_at",)) -> int:
    """Assert that a Spark DataFrame and a DuckDB query return the same multiset of rows."""
    s_cols, s_rows = spark_rows(df, ignore)
    d_cols, d_rows = duck_rows(sql, folder)
    keep = [i for i, c in enumerate(d_cols) if c not in ignore]
    d_cols = [d_cols[i] for i in keep]
    d_rows = [tuple(r[i] for i in keep) for r in d_rows]
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    left = sorted((tuple(norm(v) for v in r) for r in s_rows), key=_sort_key)
    right = sorted((tuple(norm(v) for v in r) for r in d_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first differing row:\n spark  {a}\n duckdb {b}"
    return len(left)
