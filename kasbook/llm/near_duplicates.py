"""Near-duplicate documents by MinHash banding, confirmed on full shingle sets.

1. Every text becomes its set of hashed shingles.  Equal sets form one class.
2. Each class gets many universal hash minima.  Runs of them (bands) that agree put
   classes into one neighbourhood; neighbourhoods are connected components over bands.
3. Within a neighbourhood the full sets are compared.  A large one is cut into blocks that
   meet pair by pair.  A block pair returns a spanning forest of its links, so the links
   returned never outnumber its members.
4. Connected components over the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook.functions.frames import saved
from kasbook.llm.components import connected_components
from kasbook.llm.texts import whole_row
from kasbook.llm.words import mix, shingle_hashes, word_hashes
from kasbook.sources.tables import table_path

# A pair at similarity 0.8 shares no band of 64 with a chance of (1 - 0.8**7)**64 = 3e-7.
BANDS, ROWS_PER_BAND = 64, 7
BLOCK_SHINGLES = 2_000_000  # shingles of the sets that one task compares at a time


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    words, begins = word_hashes(texts)
    for at, to in zip(begins[:-1], begins[1:]):
        yield np.unique(shingle_hashes(words[at:to], shingle))


def set_key(shingles: np.ndarray) -> int:
    """A 63-bit key of a shingle set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0] >> np.uint64(1))


class MinHasher:
    """Band keys from the minima of universal hash functions over shingle sets."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS_PER_BAND, seed: int = 1):
        random = np.random.default_rng(seed)
        n = bands * rows
        self.factor = (random.integers(0, 1 << 32, (n, 1), np.uint32) | np.uint32(1))
        self.offset = random.integers(0, 1 << 32, (n, 1), np.uint32)
        self.weights = random.integers(0, 1 << 63, rows, np.uint64) | np.uint64(1)
        self.bands = bands

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        low = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), 1024):
            values = self.factor * short[None, at:at + 1024]
            values += self.offset
            np.minimum(low, values.min(axis=1), out=low)
        return low

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        sums = (self.minima(shingles).reshape(self.bands, -1).astype(np.uint64) * self.weights).sum(axis=1, dtype=np.uint64)
        return mix(sums + np.arange(self.bands, dtype=np.uint64)).astype(np.int64)


def _spanning_links(sets: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Links that connect all pairs of sets at similarity ``least`` or more.

    A search goes from set to set and only looks at sets not reached yet, through an
    index from shingles to sets.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    order = np.argsort(ids, kind="stable")
    postings, starts = owner[order], np.searchsorted(ids[order], np.arange(ids.max() + 2))
    open_, links, percent = np.ones(len(sets), bool), [], round(100 * least)
    for seed in range(len(sets)):
        if not open_[seed]:
            continue
        open_[seed], todo = False, [seed]
        while todo and open_.any():
            at = todo.pop()
            mine = ids[begins[at]:begins[at + 1]]
            shared = np.bincount(np.concatenate([postings[starts[i]:starts[i + 1]] for i in mine]), minlength=len(sets))
            near = np.flatnonzero(open_ & (100 * shared >= percent * (sizes + sizes[at] - shared)))
            links += [(at, int(k)) for k in near]
            open_[near] = False
            todo += near.tolist()
    return links


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, shingle: int = 5) -> DataFrame:
    """Group of every document: doc_id, n_shingles, component_id and kept, one row per input row.

    ``text_key`` is a hash of the text, which tells apart rows that repeat an id.

    ``component_id`` is the least id that links reach and ``kept`` marks the document that
    bears it.  Texts without words are linked with nothing, not even with each other.
    Rows that repeat an id are compared by their texts; a row without an id is linked with
    equal sets only.  Columns other than doc_id and text are not read.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher()
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), shingle))
            bands = [hasher.band_keys(s) if len(s) else None for s in sets]
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "node", "bands"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_key"))
    profiles = saved(texts.mapInArrow(
        profile, "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, bands array<bigint>"), "text_profiles")
    # One document stands for each class of equal sets; copies are combined before they are
    # dealt out, so a large class never meets in one task.
    classes = saved(profiles.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"), F.min_by("bands", "doc_id").alias("bands")),
        "text_classes")
    banded = classes.where("first_id IS NOT NULL").select("node", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    near = banded.join(least, "band").where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b"))
    areas = connected_components(near)
    links = connected_components(_confirmed_links(texts, classes, areas, similarity, shingle))

    groups = classes.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = groups.join(ids, "component").select("node", "component_id")
    return profiles.join(by_node, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias(
            "component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _confirmed_links(texts: DataFrame, classes: DataFrame, areas: DataFrame, similarity: float,
                     shingle: int) -> DataFrame:
    """Links between classes of one area whose full shingle sets are similar enough."""
    members = areas.join(classes, "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    wanted = members.join(blocks, "component").select(
        "node", F.col("first_id").alias("doc_id"), "component", "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), shingle))
            right = pa.array([len(s) > 0 and set_key(s) == n for s, n in zip(sets, batch.column(0).to_pylist())], pa.bool_())
            yield pa.record_batch([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()),
                                   *batch.columns[2:]], ["node", "shingles", "component", "blocks", "block"]).filter(right)

    sets = texts.join(wanted, "doc_id").select("node", "text", "component", "blocks", "block").mapInArrow(
        to_sets, "node bigint, shingles binary, component bigint, blocks int, block int")
    # Every block meets every other one and itself; a single block only meets itself.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = sets.select("node", "shingles", "component", "block", other).select(
        "node", "shingles", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = _spanning_links(sets, similarity) if len(sets) > 1 else []
            return pa.record_batch([pa.array([nodes[i] for i, _ in found], pa.int64()),
                                    pa.array([nodes[j] for _, j in found], pa.int64())], ["a", "b"])

        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for node, shingles, *at in zip(*columns):
                if at != key:
                    yield links()
                    key, nodes, sets = at, [], []
                nodes.append(node)
                sets.append(np.frombuffer(shingles, np.uint64))
        yield links()

    keys = ["component", "x", "y"]
    return paired.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle: int = 5) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least id.

    Of repeated rows one stays.  Null and empty texts are in no group and stay.  Other columns may
    have any names.
    """
    groups = saved(near_duplicate_groups(docs, similarity, shingle), "near_duplicate_groups")
    same = lambda rows: (F.col("id").eqNullSafe(rows["doc_id"])) & (F.col("key") == rows["text_key"])
    keyed = docs.select(whole_row(docs), F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("key"))
    kept = groups.where("kept").groupBy("doc_id", "text_key").count()
    repeated = saved(kept.where("count > 1"), "repeated_documents")
    left = keyed.join(groups.where("NOT kept"), same(groups), "left_anti")
    once = left.join(repeated, same(repeated), "left_anti")
    copies = left.join(repeated, same(repeated), "left_semi").dropDuplicates(["id", "key"])
    return once.unionByName(copies).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share 80 % of their two-word shingles."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents")), 0.8, shingle=2).drop("text_key")
