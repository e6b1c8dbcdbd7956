"""Documents packed into training sequences of fixed length, with as few sequences as possible.

Documents are cut into tokens, and only those longer than a sequence into pieces.  A grouping
genetic algorithm then packs the pieces.  A packing inherits whole sequences, not places of
single pieces: a crossover puts the fullest sequences of one packing into another, removes the
sequences that now repeat a piece, and gives displaced pieces the tightest place that fits.

The pieces are dealt into blocks.  Several islands evolve packings of each block on their own,
and the best packing of an island migrates to the next one between rounds.  What fills its
sequences worst in each block is packed again together with that of other blocks, until a
single block is left, so blocks cost next to no sequences.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook.functions.frames import saved
from kasbook.llm.texts import text_slices
from kasbook.llm.wordpiece import byte_letters
from kasbook.sources.tables import table_path

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
CACHED_WORDS = 600_000
BLOCK_PIECES = 4_000
ISLANDS, ROUNDS, POPULATION, CROSSOVERS = 2, 3, 4, 12
REPACKED = 20  # one sequence in so many, the worst filled ones, is packed again with other blocks


# Latin letters that have one lower case, and marks after them; an apostrophe may belong to the letters.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([!-&(-/:-@\[-`{-~]*)")


class WordTokens:
    """Token ids of texts, put together from the ids of their words.

    The tokenizer must not join letters over white space, so each distinct word is cut once.
    Words of the same letters, in either case and with any marks after them, share their cut.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Plain words go straight to the model if the steps before it only lower the case, part
        # letters from marks and write bytes as letters.
        self.letters = byte_letters()
        self._part = cache(self._part_ids)
        self.direct = all(self._model(w) == self._cut(w) for w in ("Tokens", "ÉcoleſŒ,", "thereof.)"))
        self._forget()

    def _forget(self) -> None:
        self._part.cache_clear()
        # A word gets its number when it is first looked up; the empty word stands for a text's end.
        self.numbers: dict[bytes, int] = defaultdict(count(1).__next__, {b"": 0})
        self.ids, self.sizes = np.array([END_TOKEN], np.uint32), np.array([1])

    def _cut(self, word: str) -> bytes:
        """The ids of any word, as 32-bit numbers."""
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _part_ids(self, part: str) -> bytes:
        if not part.isascii():
            part = "".join(map(self.letters.__getitem__, part.encode()))
        return array("I", [token.id for token in self.tokenizer.model.tokenize(part)]).tobytes()

    def _model(self, word: str) -> bytes | None:
        """The ids of letters followed by marks; None for any other word."""
        plain = _PLAIN_WORD.fullmatch(word)
        if not plain:
            return None
        letters, marks = plain.groups()
        ids = self._part(letters.lower())
        return ids + self._part(marks) if marks else ids

    def _learn(self, words: list[str]) -> list[bytes]:
        found = [self._model(word) if self.direct else None for word in words]
        other = [k for k, ids in enumerate(found) if ids is None]
        for k, cut in zip(other, self.tokenizer.encode_batch_fast([words[k] for k in other], add_special_tokens=False)):
            found[k] = array("I", cut.ids).tobytes()
        return found

    def _remember(self, words: list[bytes]) -> None:
        found = self._learn([word.decode() for word in words])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64) // 4])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end token, and where each text begins."""
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        words: list[bytes] = []
        for text in texts:
            words += text.split()
            words.append(b"")
        known = len(self.numbers)
        chosen = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > known:
            self._remember(list(islice(self.numbers, known, None)))
        sizes, begins = self.sizes[chosen], np.cumsum(self.sizes) - self.sizes
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(begins[chosen] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.append(0, ends[chosen == 0])


def token_pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``most`` tokens of every row: doc_id, piece, start, length and ids.

    ``tokenizer`` is the text of a tokenizer file.  ``ids`` holds little-endian 32-bit numbers.  A
    null or empty text has the end token alone.  Rows with equal ids each give their pieces, and
    columns other than doc_id and text are not read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer)
        for batch in batches:
            for rows, texts in text_slices(batch, 1):
                ids, begins = tokens.encode(texts)
                pieces = -(-np.diff(begins) // most)
                owner = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * most
                length = np.minimum(np.diff(begins)[owner] - start, most)
                # Pieces follow each other without gaps, as their texts do.
                borders = pa.array(4 * np.append(0, np.cumsum(length)), pa.int64())
                data = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, borders.buffers()[1], pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([rows.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start),
                                       pa.array(length), data.cast(pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def _best_fit(packing: np.ndarray, items: np.ndarray, lengths: np.ndarray, room: np.ndarray, capacity: int) -> np.ndarray:
    """``packing`` with ``items`` put, in order, where the least room is left over.

    ``room`` is the free room of the sequences numbered from 0; new ones follow them.
    """
    free = sorted((int(space) << 32) | k for k, space in enumerate(room) if space)
    after, places = len(room), []
    for length in lengths[items].tolist():
        at = bisect_left(free, length << 32)
        if at < len(free):
            space = free.pop(at)
        else:
            space = (capacity << 32) | after
            after += 1
        places.append(space & 0xFFFFFFFF)
        if (space >> 32) > length:
            insort(free, space - (length << 32))
    packing[items] = places
    return packing


def _fitness(packing: np.ndarray, lengths: np.ndarray) -> tuple[int, int]:
    """Fewer sequences are better; of equal numbers, the one with fuller and emptier sequences."""
    fill = np.bincount(packing, lengths).astype(np.int64)
    return -len(fill), int((fill * fill).sum())


def _crossover(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, random: np.random.Generator) -> np.ndarray:
    """``a`` with the fullest sequences of ``b`` put into it whole."""
    fullest = np.argsort(-np.bincount(b, lengths), kind="stable")
    injected = fullest[:int(len(fullest) * random.uniform(0.2, 0.9))]
    moved = np.isin(b, injected)
    fill = np.bincount(a, lengths)
    broken = np.zeros(len(fill), bool)
    broken[a[moved]] = True  # sequences that would repeat a piece
    broken[np.argsort(fill, kind="stable")[:1 + len(fill) // 20]] = True  # and the emptiest ones
    stay = ~moved & ~broken[a]
    child = np.empty(len(a), np.int64)
    groups, child_groups = np.unique(np.where(moved, b + len(fill), a)[moved | stay], return_inverse=True)
    child[moved | stay] = child_groups
    room = capacity - np.bincount(child_groups, lengths[moved | stay], len(groups)).astype(np.int64)
    displaced = np.flatnonzero(~moved & ~stay)
    return _best_fit(child, displaced[np.argsort(-lengths[displaced], kind="stable")], lengths, room, capacity)


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, seed: int) -> list[np.ndarray]:
    """The packings after some crossovers, best first; evolution ends where no sequence can be saved."""
    random = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    while len(population) < POPULATION:
        population.append(_best_fit(np.empty(len(lengths), np.int64), random.permutation(len(lengths)), lengths,
                                    np.zeros(0, np.int64), capacity))
    ranked = sorted(((_fitness(p, lengths), k, p) for k, p in enumerate(population)), key=lambda r: (r[0], -r[1]), reverse=True)
    for step in range(CROSSOVERS):
        if -ranked[0][0][0] <= least:
            break
        i, j = random.choice(len(ranked), 2, replace=False)
        child = _crossover(ranked[i][2], ranked[j][2], lengths, capacity, random)
        ranked.append((_fitness(child, lengths), POPULATION + step, child))
        ranked.sort(key=lambda r: (r[0], -r[1]), reverse=True)
        ranked.pop()
    return [p for _, _, p in ranked[:POPULATION]]


def _packed_blocks(blocks: DataFrame, count: int, capacity: int) -> DataFrame:
    """``blocks`` (block, rows, lengths) with the best packing that its islands found."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block, island, round_ = (batch.column(c)[k].as_py() for c in (0, 1, 2))
                lengths = batch.column(3)[k].values.to_numpy().astype(np.int64)
                population = [p.values.to_numpy().astype(np.int64) for p in batch.column(4)[k]]
                evolved = evolve(lengths, population, capacity, seed=hash((block, island, round_)) & 0xFFFFFFFF)
                sequences, squares = _fitness(evolved[0], lengths)
                yield pa.record_batch(
                    [*(batch.column(c).slice(k, 1) for c in (0, 1)), pa.array([round_ + 1], pa.int32()), batch.column(3).slice(k, 1),
                     pa.array([[p.astype(np.int32) for p in evolved]], pa.list_(pa.list_(pa.int32()))),
                     pa.array([-sequences], pa.int64()), pa.array([squares], pa.int64())],
                    ["block", "island", "round", "lengths", "population", "sequences", "squares"])

    columns = "block bigint, island int, round int, lengths array<int>, population array<array<int>>"
    islands = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                            F.lit(0).alias("round"), "lengths", F.array().cast("array<array<int>>").alias("population"))
    for round_ in range(ROUNDS):
        dealt = islands.repartition(min(count * ISLANDS, 10_000), "block", "island")
        islands = saved(dealt.mapInArrow(step, columns + ", sequences bigint, squares bigint"), "packing_islands")
        if round_ < ROUNDS - 1:
            migrants = islands.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                                      F.slice("population", 1, 1).alias("migrant"))
            islands = islands.join(migrants, ["block", "island"]).select(
                "block", "island", "round", "lengths",
                F.concat("migrant", F.slice("population", 1, POPULATION - 1)).alias("population"))
    best = islands.groupBy("block").agg(F.min_by(F.col("population")[0], F.struct(
        "sequences", -F.col("squares"), "island")).alias("packing"))
    return blocks.join(best, "block")


def _placed(blocks: DataFrame, level: int, last: bool) -> DataFrame:
    """Each row's sequence and offset; no sequence where it is to be packed again."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows, lengths, packing = (batch.column(c)[k].values.to_numpy() for c in (1, 2, 3))
                order = np.argsort(packing, kind="stable")
                ends = np.cumsum(lengths[order], dtype=np.int64)
                fill = np.bincount(packing, lengths).astype(np.int64)
                offset = ends - lengths[order] - (np.cumsum(fill) - fill)[packing[order]]
                again = np.zeros(len(fill), bool)
                if not last:
                    again[np.argsort(fill, kind="stable")[:1 + len(fill) // REPACKED]] = True
                number = (level << 58) + (batch.column(0)[k].as_py() << 24) + packing[order].astype(np.int64)
                yield pa.record_batch([pa.array(rows[order]), pa.array(lengths[order]), pa.array(number, mask=again[packing[order]]),
                                       pa.array(offset)], ["row", "length", "sequence_id", "offset"])

    return blocks.select("block", "rows", "lengths", "packing").mapInArrow(
        place, "row bigint, length int, sequence_id bigint, offset bigint")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence that each is packed into and its offset there.

    Only the column ``length`` decides, and a null one counts as 0.  Pieces of ``capacity`` or more
    have a sequence of their own.  The other columns stay; columns named sequence_id and offset
    are replaced.  Equal rows are packed as pieces of their own.
    """
    size = F.coalesce(F.col("piece.length"), F.lit(0)).cast("bigint")
    rows = saved(pieces.select(F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row")), "pieces")
    items = rows.where(size < capacity).select("row", size.cast("int").alias("length"))
    level, places = 0, None
    while (waiting := items.count()) or places is None:
        count = max(1, round(waiting / BLOCK_PIECES))
        dealt = items.withColumn("block", F.pmod(F.xxhash64("row", F.lit(level)), F.lit(count)))
        # Longest first, in an order that does not depend on how rows arrive.
        members = F.sort_array(F.collect_list(F.struct("length", "row")), asc=False)
        blocks = saved(dealt.groupBy("block").agg(members.alias("m")).select(
            "block", F.col("m.row").alias("rows"), F.col("m.length").alias("lengths")), "packing_blocks")
        placed = saved(_placed(_packed_blocks(blocks, count, capacity), level, count == 1), "packed_pieces")
        done = placed.where("sequence_id IS NOT NULL").select("row", "sequence_id", "offset")
        places = done if places is None else places.unionByName(done)
        if count == 1:
            break
        items, level = placed.where("sequence_id IS NULL").select("row", "length"), level + 1
    kept = [F.col(f"piece.`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    own = F.coalesce("sequence_id", -1 - F.col("row")).alias("sequence_id")
    return rows.join(places, "row", "left").select(*kept, own, F.coalesce("offset", F.lit(0)).cast("bigint").alias("offset"))


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, length and the ids of all their pieces in order."""
    part = F.struct("offset", "ids")
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.sort_array(F.collect_list(part)).alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts.ids", F.lit(b""), lambda all_, ids: F.concat(all_, ids)).alias("ids"))


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file (default: the word vocabulary in TOKENIZER_DIR)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where the pieces of all documents stand in the packed sequences, with checksums of their ids."""
    pieces = token_pieces(spark.read.parquet(table_path(folder, "documents")), read_tokenizer(tokenizer))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
