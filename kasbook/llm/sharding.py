"""Reproducible global shuffle of documents into shards.

Documents get row numbers in the order of their ids.  A Feistel permutation over the row
numbers then gives every row its place in the shuffled order, from which shard and slot
follow.  The permutation can be computed for any row alone and can be inverted, so no
shuffled order is stored anywhere.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook.functions.frames import number_rows
from kasbook.llm.texts import whole_row
from kasbook.llm.words import mix
from kasbook.sources.tables import table_path

ROUNDS = 6


def _rounds(x: np.ndarray, half: int, seed: int, order) -> np.ndarray:
    """Feistel rounds over numbers of ``2 * half`` bits; a reversed ``order`` inverts them."""
    low = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & low
    for k in order:
        left, right = right, left ^ (mix(right + np.uint64((seed * ROUNDS + k) & 0xFFFFFFFF)) & low)
    return (left << np.uint64(half)) | right


def permute(rows: np.ndarray, total: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Places of row numbers 0..total-1 in the shuffled order, or rows of places.

    The rounds permute the smallest power of four that holds ``total`` numbers.  A number
    that leaves 0..total-1 goes through them again until it comes back (cycle walking).
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    swap = lambda x: ((x & np.uint64((1 << half) - 1)) << np.uint64(half)) | (x >> np.uint64(half))
    step = (lambda x: swap(_rounds(swap(x), half, seed, range(ROUNDS - 1, -1, -1)))) if inverse else (
        lambda x: _rounds(x, half, seed, range(ROUNDS)))
    x = step(np.asarray(rows).astype(np.uint64))
    while (outside := x >= np.uint64(total)).any():
        x[outside] = step(x[outside])
    return x.astype(np.int64)


def add_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``docs``.

    Shard sizes differ by one row at most and the slots of a shard have no gaps.  Equal
    ids are told apart by their texts (without a text column, by all others); rows equal in
    both may swap places.  A null id sorts first.  Columns named shard and slot are
    replaced; the others are kept, whatever their names.
    """
    told_by = ["text"] if "text" in docs.columns else [c for c in docs.columns if c != "doc_id"]
    keyed = docs.select(whole_row(docs, without=("shard", "slot")), F.col("doc_id").alias("id"),
                        F.xxhash64(*[docs[f"`{c}`"] for c in told_by]).alias("digest"))
    numbered = number_rows(keyed, ["id", "digest"], "number")
    total = numbered.count()

    @F.pandas_udf("bigint")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), total, seed))

    placed = numbered.select("row", place("number").alias("place"))
    return placed.select("row.*", F.expr(f"CAST(place % {int(shards)} AS INT)").alias("shard"),
                         F.expr(f"place DIV {int(shards)}").alias("slot"))


def shard_plan(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    The law is ``rows``: row counts differ by one at most.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).cast("long").alias("text_crc32"))
    return add_shards(narrow, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of all documents in 16 shards."""
    return shard_plan(spark.read.parquet(table_path(folder, "documents")))
