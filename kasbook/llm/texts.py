"""Rows of documents carried whole, and their texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasbook.llm.words import text_bytes

SLICE_BYTES = 1 << 22


def whole_row(docs: DataFrame, without: tuple[str, ...] = ()) -> Column:
    """All columns of ``docs`` as one column ``row``, so that their names meet no others."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns if c not in without]).alias("row")


def text_slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Consecutive rows of ``batch`` with their texts in UTF-8, about ``most`` bytes at a time.

    A longer text comes alone and whole; a null text is empty.
    """
    texts = batch.column(column)
    _, offsets = text_bytes(texts)
    at = 0
    while at < batch.num_rows:
        to = max(int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1, at + 1)
        rows = batch.slice(at, to - at)
        yield rows, rows.column(column).cast(pa.large_binary()).fill_null(b"").to_pylist()
        at = to
