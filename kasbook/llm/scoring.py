"""Probability of documents under a self-attention model and under word frequencies.

Word and subword counts come from all training documents, and the attention weights are
fitted on all of their subwords: every task carries the fit on over its own texts, and the
mean of their weights is where the next round starts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kasbook.functions.frames import saved
from kasbook.llm.attention import (
    BATCH,
    CLASSES,
    CONTEXT,
    OVERLAP,
    PAIRED,
    STEPS,
    attention_model,
    first_state,
    fit,
    subword_classes,
)
from kasbook.llm.words import WORDS, word_hashes
from kasbook.sources.tables import table_path

ROUNDS = 8  # times that the tasks' weights are averaged
COMMON_WORDS = 1 << 18  # words whose counts every task gets; the others are joined
CACHE_WORDS = 1 << 20


class Subwords:
    """Subword numbers of words, each distinct word cut once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(definition)
        self.model.encode_special_tokens = True
        self.end = self.model.get_vocab_size(with_added_tokens=True)
        self.begin = self.end + 1
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.hashes, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.pieces = np.zeros(0, np.int64)

    def number(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of every word of lower-case texts, and how many words each text has."""
        if len(self.index) > CACHE_WORDS:
            self.clear()
        words = [WORDS.findall(t) for t in texts]
        known, index = len(self.index), self.index
        numbers = np.fromiter((index.setdefault(w, len(index)) for w in chain.from_iterable(words)), np.int64)
        if new := list(index)[known:] if len(index) > known else []:
            cut = [e.ids for e in self.model.encode_batch_fast(new, add_special_tokens=False)]
            self.hashes = np.concatenate([self.hashes, word_hashes(pa.array(new, pa.large_string()))[0]])
            self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, cut), np.int64, len(cut))])
            self.pieces = np.concatenate([self.pieces, np.fromiter(chain.from_iterable(cut), np.int64)])
        return numbers, np.fromiter(map(len, words), np.int64, len(words))

    def sequences(self, numbers: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subwords of each text between a begin and an end mark, and where each text begins."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(self.sizes) - self.sizes)[numbers] - ends + sizes, sizes)
        per_text = np.diff(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(words)])])
        begins = np.concatenate([[0], np.cumsum(per_text + 2)])
        tokens = np.full(begins[-1], self.begin)
        tokens[begins[1:] - 1] = self.end
        inner = np.ones(len(tokens), bool)
        inner[begins[:-1]] = inner[begins[1:] - 1] = False
        tokens[inner] = self.pieces[source]
        return tokens, begins


def lower_texts(texts: pa.Array) -> list[str]:
    """Texts with A-Z as a-z; null is empty."""
    return pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")).to_pylist()


def cut_corpus(docs: DataFrame, definition: str) -> DataFrame:
    """All texts of ``docs`` as subwords, and counts that are still to be summed.

    A row has the ``tokens`` of a text, or else a count: where ``word`` is true, ``key`` is a
    word's hash, elsewhere the number of a subword.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, words = Subwords(definition), np.zeros(0, np.int64)
        pieces, kind = np.zeros(subwords.begin + 1, np.int64), np.min_scalar_type(subwords.begin)

        def table(word: bool, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(np.full(len(keys), word)), pa.array(keys), pa.array(n), pa.nulls(len(keys), pa.binary())],
                                   ["word", "key", "n", "tokens"])

        for texts in (texts[at:at + 1_000] for texts in (lower_texts(b.column(0)) for b in batches)
                      for at in range(0, len(texts), 1_000)):
            if len(subwords.index) > CACHE_WORDS:
                yield table(True, subwords.hashes.astype(np.int64), words)
                subwords.clear()
                words = words[:0]
            numbers, sizes = subwords.number(texts)
            more = np.bincount(numbers, minlength=len(subwords.index))
            more[:len(words)] += words
            words = more
            tokens, begins = subwords.sequences(numbers, sizes)
            pieces += np.bincount(tokens, minlength=len(pieces))
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [
                None, pa.py_buffer(begins * kind.itemsize), pa.py_buffer(tokens.astype(kind))])
            none = pa.nulls(len(texts), pa.int64())
            yield pa.record_batch([pa.nulls(len(texts), pa.bool_()), none, none, data.cast(pa.binary())], ["word", "key", "n", "tokens"])
        yield table(True, subwords.hashes.astype(np.int64), words)
        some = np.flatnonzero(pieces[:subwords.begin])
        yield table(False, some, pieces[some])

    return saved(docs.select("text").mapInArrow(cut, "word boolean, key bigint, n bigint, tokens binary"), "corpus_subwords")


def token_texts(batches: Iterator[pa.RecordBatch], begin: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Subwords of some texts at a time, and where each text begins."""
    kind = np.min_scalar_type(begin)
    for batch in batches:
        for at in range(0, batch.num_rows, 1_000):
            column = batch.column(0).slice(at, 1_000).cast(pa.large_binary())
            _, offsets, data = column.buffers()
            begins = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // kind.itemsize
            yield np.frombuffer(data, kind)[begins[0]:begins[-1]].astype(np.int64), begins - begins[0]


def pair_counts(texts: DataFrame, kinds: tuple[np.ndarray, ...]) -> np.ndarray:
    """How often a subword of each column comes after one of each class."""
    shared, width = texts.sparkSession.sparkContext.broadcast(kinds[1:]), PAIRED + CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (classes, columns), pairs = shared.value, np.zeros(CLASSES * width, np.int64)
        begin = len(classes) - 1
        for tokens, _ in token_texts(batches, begin):
            follows = tokens[1:] != begin
            pairs += np.bincount((classes[tokens[:-1]] * width + columns[tokens[1:]])[follows], minlength=len(pairs))
        some = np.flatnonzero(pairs)
        yield pa.record_batch([pa.array(some), pa.array(pairs[some])], ["key", "n"])

    found = texts.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(CLASSES * width)
    table[found["key"].to_numpy(np.int64)] = found["n"]
    return table.reshape(CLASSES, width)


def fit_weights(texts: DataFrame, kinds: tuple[np.ndarray, ...], subwords: int) -> np.ndarray:
    """Attention weights fitted on every one of the ``subwords`` of ``texts``.

    A small corpus is read several times, so that the fit takes enough steps.  The number of
    tasks follows the corpus, and their weights are averaged on the executors first.
    """
    least = STEPS * BATCH * (CONTEXT - OVERLAP)
    passes = max(1, round(least / max(subwords, 1)))
    tasks = max(1, round(subwords * passes / least))
    context, state = texts.sparkSession.sparkContext, first_state()
    shape = state.shape
    row = lambda state, n: pa.record_batch([pa.array([state.tobytes()]), pa.array([n])], ["state", "n"])

    def mean(rows: Iterator[tuple[bytes, int]]) -> tuple[np.ndarray, int]:
        total, windows = np.zeros(shape), 0
        for data, n in rows:
            total += n * np.frombuffer(data, np.float32).reshape(shape).astype(np.float64)
            windows += n
        return (total / max(windows, 1)).astype(np.float32), windows

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield row(*mean(pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist())))

    for part in range(ROUNDS if subwords else 0):
        shared = context.broadcast((state, kinds[:2]))

        def carry_on(batches: Iterator[pa.RecordBatch], shared=shared, part=part) -> Iterator[pa.RecordBatch]:
            state, kinds = shared.value
            yield row(*fit(state, token_texts(batches, len(kinds[0]) - 1), kinds, passes, part, ROUNDS))

        fitted = texts.coalesce(tasks).mapInArrow(carry_on, "state binary, n bigint")
        state, _ = mean(fitted.repartition(int(np.ceil(tasks ** 0.5))).mapInArrow(average, "state binary, n bigint").collect())
    return state[0]


def score_documents(docs: DataFrame, usable: Column, definition: str) -> DataFrame:
    """Scores of every row of ``docs`` learnt from the ``usable`` ones.

    ``score`` is the attention model's log10 probability of the text and ``base_score`` that
    of its words and end by smoothed frequency.  A null text is empty and has only its end.
    Rows with equal ids each give a row; other columns are not read.
    """
    training = docs.where(usable)
    cut = cut_corpus(training, definition)
    counts = saved(cut.where("word IS NOT NULL").groupBy("word", "key").agg(F.sum("n").alias("n")), "corpus_counts")
    words = counts.where("word")
    ends = int(training.count())
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).collect()[0]
    train_tokens, bottom = total + ends, total + ends + 0.1 * (distinct + (ends > 0) + 1)
    value = lambda c: np.log10((c + 0.1) / bottom)

    found = counts.where("NOT word").toPandas()  # one row per subword at most
    pieces = np.zeros(Subwords(definition).begin + 1)
    pieces[found["key"].to_numpy(np.int64)] = found["n"]
    kinds, texts = subword_classes(pieces), cut.where("tokens IS NOT NULL").select("tokens")
    model = attention_model(fit_weights(texts, kinds, int(pieces.sum())), kinds, pieces, pair_counts(texts, kinds))

    common = words.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).select("key", "n").toPandas().sort_values("key")
    shared = docs.sparkSession.sparkContext.broadcast((model, common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))
    complete = distinct <= len(common)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys, numbers_of = shared.value
        subwords = Subwords(definition)
        looked = np.zeros(0, np.int64)
        parts = ((ids[at:at + 500], texts[at:at + 500])
                 for ids, texts in ((b.column(0).to_pylist(), lower_texts(b.column(1))) for b in batches)
                 for at in range(0, len(ids), 500))
        for ids, texts in parts:
            numbers, sizes = subwords.number(texts)
            if len(looked) > len(subwords.hashes):
                looked = looked[:0]
            new = subwords.hashes[len(looked):].astype(np.int64)
            at = np.minimum(np.searchsorted(keys, new), max(len(keys) - 1, 0))
            hit = keys[at] == new if len(keys) else np.zeros(len(new), bool)
            looked = np.concatenate([looked, np.where(hit, numbers_of[at] if len(keys) else 0, 0)])
            owner, n = np.repeat(np.arange(len(ids)), sizes), looked[numbers]
            base = np.bincount(owner[n > 0], value(n[n > 0]), len(ids)) + value(ends)
            rare = [subwords.hashes[part].astype(np.int64) for part in np.split(
                numbers[n == 0], np.cumsum(np.bincount(owner[n == 0], minlength=len(ids)))[:-1])]
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(sizes + 1), pa.array(np.bincount(owner, n > 0, len(ids)).astype(np.int64) + (ends > 0)),
                 pa.array(base), pa.array(model.score(*subwords.sequences(numbers, sizes))), pa.array(rare, pa.list_(pa.int64()))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scored_documents")
    unseen = value(0) * F.size("rare")
    out = scored.withColumn("base_score", F.col("base_score") + unseen)
    if not complete:  # words that are not common: those with a count get its value instead
        seen = scored.select("row", F.explode("rare").alias("key")).join(words.select("key", "n"), "key").groupBy("row").agg(
            F.count(F.lit(1)).alias("more"), F.sum(F.log10((F.col("n") + 0.1) / bottom) - value(0)).alias("gain"))
        out = out.join(seen, "row", "left").withColumns({
            "n_known": F.col("n_known") + F.coalesce("more", F.lit(0)),
            "base_score": F.col("base_score") + F.coalesce("gain", F.lit(0.0))})
    return out.select("doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Scores of all documents; a tenth of the ids is held out of the training."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scores = score_documents(spark.read.parquet(table_path(folder, "documents")), ~held_out, definition)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
