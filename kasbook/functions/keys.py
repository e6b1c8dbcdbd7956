"""Metric path keys and the integer ids derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def metric_key(prefix: Column | str, *dimensions: Column | str) -> Column:
    """``prefix/dim1/dim2/...`` with dates as yyyy-MM-dd and numbers in decimal."""
    parts = [F.col(d) if isinstance(d, str) else d for d in dimensions]
    return F.concat_ws("/", prefix if isinstance(prefix, Column) else F.lit(prefix), *[p.cast("string") for p in parts])


def metric_id(key: Column | str) -> Column:
    """A 64-bit id that is a pure function of the metric key (xxHash64 of its text)."""
    col = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(col)
