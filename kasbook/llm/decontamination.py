"""Find benchmark passages in training documents, tolerating substituted words.

Fixed masks read some word positions of a window and ignore the others, so a window still
hashes alike when an ignored word was replaced.  Masked hashes of the documents are joined
with those of the benchmark.  Around each hit, document and benchmark item are laid over
each other and must agree in most words of a long enough stretch, or of the whole item.

Most document windows hash like nothing in the benchmark.  A bit table of fixed size, made
from the benchmark's hashes, lets the scan drop them before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook.functions.frames import saved
from kasbook.llm.texts import whole_row
from kasbook.llm.words import mix, word_hashes
from kasbook.sources.tables import table_path

# Spaced seeds: 1 reads a word, 0 ignores it.
MASKS = ("11101001011", "11010110011", "10110011101", "1111111")
TABLE_BITS = 24
CHUNK = 64  # words at least, and as many as the longest item has; a hit is passed on with its chunk and those beside it
LEAST_WORDS = 8  # agreeing words, less four for each other word between them
ITEM_SHARE = 0.7  # of an item's words; so many make a match wherever the other words stand


def masked_hashes(words: np.ndarray, masks: tuple[str, ...] = MASKS) -> list[np.ndarray]:
    """For each mask the hash of every window of ``words``."""
    out = []
    for number, mask in enumerate(masks):
        n = max(len(words) - len(mask) + 1, 0)
        sums = np.full(n, number, np.uint64)
        for k, reads in enumerate(mask):
            if reads == "1":
                sums = sums * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
        out.append(mix(sums))
    return out


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each key in the bit table."""
    return (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64), (keys & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)


def _benchmark_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, begins = word_hashes(batch.column(1))
        for item, at, to in zip(batch.column(0).to_pylist(), begins[:-1], begins[1:]):
            for keys in masked_hashes(words[at:to]):
                yield pa.record_batch([pa.array([item] * len(keys), pa.int64()), pa.array(keys.astype(np.int64)),
                                       pa.array(np.arange(len(keys), dtype=np.int32))], ["item", "key", "item_at"])


def _bit_table(keys: DataFrame) -> np.ndarray:
    """Bit table of the keys, combined on the executors; at most 2**TABLE_BITS / 64 rows come back."""
    low = F.col("key").bitwiseAND((1 << TABLE_BITS) - 1)
    place = F.explode(F.array(F.shiftrightunsigned("key", 64 - TABLE_BITS), low)).alias("place")
    # Shifts count modulo 64, so shifting by the place picks its bit in the 64-bit word.
    cells = keys.select(place).groupBy(F.shiftright("place", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def best_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """Score, start and end of the stretch with the most agreeing words, less four for each other."""
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
    gains = sums - np.minimum.accumulate(sums)
    end = int(gains.argmax())
    start = int(sums[:end + 1].argmin()) if end else 0
    return int(gains[end]), start, end


def agreeing_words(same: np.ndarray, item_words: int, least_words: int) -> int:
    """Score of the best stretch, or if that is too low, how many words agree when they are most of the item."""
    score, agree = best_stretch(same)[0], int(same.sum())
    return agree if score < least_words and agree >= ITEM_SHARE * item_words else score


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Overlaps of documents with benchmark items: doc_id, text_key, item_id and the agreeing words.

    One row per document and item that share a stretch with at least ``least_words``
    agreeing words, where each other word inside costs four, or that agree in at least
    ``least_words`` words and ``ITEM_SHARE`` of the whole item.  Case does not count.
    Null and empty texts, and items shorter than the shortest mask, match nothing.
    ``text_key`` is a hash of the text, which tells apart rows that repeat an id or have
    none.  Items without an id count as one item.  Other columns are not read.
    """
    items = saved(benchmark.select(F.monotonically_increasing_id().alias("item"), F.lower("text").alias("text"),
                                   F.col("item_id").cast("bigint")), "benchmark_items")
    keys = saved(items.select("item", "text").mapInArrow(_benchmark_keys, "item bigint, key bigint, item_at int"), "benchmark_keys")
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(_bit_table(keys)))
    last = keys.agg(F.max("item_at")).collect()[0][0] or 0
    size = max(CHUNK, last + min(map(len, MASKS)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(table.value).view(bool)
        for batch in batches:
            words, begins = word_hashes(batch.column(1))
            found: dict[int, list[tuple[int, int]]] = {}
            for hashes in masked_hashes(words):
                first, second = _places(hashes)
                some = np.flatnonzero(bits[first])
                for at in some[bits[second[some]]].tolist():
                    found.setdefault(at // size, []).append((at, int(hashes[at].astype(np.int64))))
            rows = []
            for chunk, hits in sorted(found.items()):
                owners = np.searchsorted(begins, [at for at, _ in hits], "right") - 1
                for owner in sorted(set(owners.tolist())):
                    low = max(int(begins[owner]), (chunk - 1) * size)
                    high = min(int(begins[owner + 1]), (chunk + 2) * size)
                    rows.append((batch.column(0)[owner].as_py(), batch.column(2)[owner].as_py(), words[low:high].tobytes(),
                                 [{"key": key, "at": at - low} for (at, key), o in zip(hits, owners) if o == owner]))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32())]))]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * 4, kinds)],
                                  ["doc_id", "text_key", "words", "hits"])

    chunks = docs.select(F.col("doc_id").cast("bigint"), F.lower("text").alias("text"), F.xxhash64("text").alias("text_key")).mapInArrow(
        scan, "doc_id bigint, text_key bigint, words binary, hits array<struct<key:bigint,at:int>>")
    chunks = saved(chunks.withColumn("chunk", F.monotonically_increasing_id()), "benchmark_hits")
    hits = chunks.select("chunk", F.explode("hits").alias("hit")).select("chunk", "hit.key", "hit.at")
    # Many hits of one passage lie on one diagonal and are verified once.
    laid = hits.join(keys, "key").select("chunk", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    pairs = laid.join(chunks.select("chunk", "doc_id", "text_key", "words"), "chunk").join(items, "item").select(
        "doc_id", "text_key", "item_id", "shift", "words", "text")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_words, begins = word_hashes(batch.column(5))
            scores = []
            for k, (shift, words) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())):
                doc, item = np.frombuffer(words, np.uint64), item_words[begins[k]:begins[k + 1]]
                low, high = max(shift, 0), min(len(doc), len(item) + shift)
                scores.append(agreeing_words(doc[low:high] == item[low - shift:high - shift], len(item), least_words))
            yield pa.record_batch([*batch.columns[:3], pa.array(scores, pa.int64())],
                                  ["doc_id", "text_key", "item_id", "agreeing_words"])

    return pairs.mapInArrow(verify, "doc_id bigint, text_key bigint, item_id bigint, agreeing_words bigint").where(
        F.col("agreeing_words") >= least_words).groupBy("doc_id", "text_key", "item_id").agg(F.max("agreeing_words").alias("agreeing_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without those that hold a benchmark passage.

    Null and empty texts stay.  Of rows with one id, only those with a passage go.  Other columns
    may have any names.
    """
    found = saved(benchmark_overlaps(docs, benchmark, least_words).select(
        F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).distinct(), "contaminated_documents")
    keyed = docs.select(whole_row(docs), F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("key"))
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("found_key"))
    return keyed.join(found, same, "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the items and the agreeing words."""
    return benchmark_overlaps(spark.read.parquet(table_path(folder, "documents")),
                              spark.read.parquet(table_path(folder, "benchmark"))).drop("text_key")
