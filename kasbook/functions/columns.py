"""Time and typing helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros, day = F.unix_micros(col), F.lit(MICROS_PER_DAY)
    # The time of day is taken off first: whole days divide without rounding.
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def ts_lit(value: datetime | str) -> Column:
    """A timestamp literal for an instant; naive datetimes and strings are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: date | str) -> Column:
    """A date literal."""
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.date_from_unix_date(F.lit((value - date(1970, 1, 1)).days))


def split_ddl(ddl: str) -> list[tuple[str, str]]:
    """Split ``"a bigint, b decimal(28,2)"`` into ``[("a", "bigint"), ("b", "decimal(28,2)")]``."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            part = ddl[start:i].strip()
            if part:
                name, dtype = part.split(None, 1)
                fields.append((name, dtype.strip()))
            start = i + 1
    return fields


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` in its order, cast to its types.

    One projection built from SQL expressions; casts to a column's own type vanish
    during analysis.
    """
    return df.selectExpr(*[f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in split_ddl(ddl)])
