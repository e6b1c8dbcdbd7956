"""Toxicity of documents by a support vector machine with a subsequence string kernel.

Two strings are alike when they share ordered letter triples.  A triple may have letters
between its own, at a discount for each, so an insult with inserted or dropped letters still
resembles the plain one.  Landmark strings turn the kernel into a short vector (Nyström), on
which a linear machine learns from the sentences of labelled documents which words are
insults.  A label holds for a whole text, of which one word may be the insult: in rounds, the
machine takes the word of each labelled text that it finds worst as the text's example, and
learns again.  A trained machine folds into one weight per triple, so all words of a batch are
scored at once.  A document is judged by its worst word, and by how many of its words are bad.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook.functions.frames import saved
from kasbook.llm.words import text_bytes
from kasbook.sources.tables import table_path

DECAY = 0.6
SPANS = [(a, b) for b in range(2, 5) for a in range(1, b)]  # places of a triple's later letters
TRAINING_TEXTS = 3_000  # labelled texts of each class that the machine is fitted on at most
LANDMARKS = 160  # words that others are compared with: every insult stem, and other words up to this number or two thirds of it
EVIDENCE = 11.0  # a beginning this unlikely by chance (about e**-11) counts as an insult stem
ROUNDS = 4
_PIECE = 1 << 20

# 0 is the blank before a word; letters without case, other bytes folded into the rest of 64 codes.
_CODES = np.array([0 if b == 32 or 9 <= b <= 13 else 1 + (b | 32) - 97 if 97 <= (b | 32) <= 122 and b < 128
                   else 27 + b % 37 for b in range(256)], np.int32)


_MARKS = np.array([b < 128 and chr(b).isprintable() and not chr(b).isalnum() and b != 32 for b in range(256)])


def _codes(data: np.ndarray) -> np.ndarray:
    """Letter codes: marks around a word are blanks, and marks inside it are inserted letters.

    So is a blank between two single letters.
    """
    mark = _MARKS[data]
    outer = (_CODES[data] == 0) | mark
    edge = mark.copy()
    edge[1:-1] &= outer[:-2] | outer[2:]
    codes = np.where(edge, 0, np.where(mark, 63, _CODES[data]))
    blank = codes == 0
    if len(codes) >= 5:
        spelled = blank[2:-2] & ~blank[1:-3] & blank[:-4] & ~blank[3:-1] & blank[4:]
        # The first and the last gap of a spelled word have a letter and a blank on one side.
        codes[2:-2][spelled] = 63
    return codes


def _triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each span: triple numbers by first letter, whether they lie in one word, the discount."""
    letter = codes > 0
    within = np.ones(len(codes), bool)
    reach = 0
    for a, b in SPANS:
        while reach < b:  # the letters from the next one to the last must all belong to the word
            reach += 1
            within = within[:len(codes) - reach] & letter[reach:]
        n = len(codes) - b
        if n > 0:
            yield (codes[:n] << 12) | (codes[a:a + n] << 6) | codes[b:], within[:n], DECAY ** (b - 2)


def _norm(length: np.ndarray) -> np.ndarray:
    """Length of a word's vector if no triple repeats."""
    return np.sqrt(sum(np.maximum(length + 1 - b, 0) * DECAY ** (2 * (b - 2)) for _, b in SPANS) + 1.0)


def word_values(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and kernel value of every word in letter codes that begin with a blank."""
    values = np.zeros(len(codes), np.float32)
    for numbers, within, discount in _triples(codes):
        values[:len(numbers)] += np.where(within, weights[numbers], 0) * np.float32(discount)
    letter = codes > 0
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter & ~np.append(letter[1:], False)) + 1
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return starts, (sums[ends] - sums[starts - 1]) / _norm(ends - starts)


class Landmarks:
    """Strings that others are compared with; only the triples that occur in them are kept."""

    def __init__(self, words: list[bytes]):
        self.column = np.full(1 << 18, -1, np.int32)
        found = np.unique(np.concatenate([numbers[within] for numbers, within, _ in _triples(_joined(words))]))
        self.column[found], self.numbers = np.arange(len(found)), found
        self.rows = self._counts(words)

    def _counts(self, words: list[bytes]) -> np.ndarray:
        """Discounted counts of the known triples in each word, at unit length if none repeats."""
        codes, counts = _joined(words), np.zeros((len(words), len(self.numbers)), np.float32)
        owner = np.cumsum(codes == 0) - 1
        for numbers, within, discount in _triples(codes):
            here = np.flatnonzero(within & (self.column[numbers] >= 0))
            np.add.at(counts, (owner[here], self.column[numbers[here]]), np.float32(discount))
        return counts / _norm(np.array([len(w) for w in words]))[:, None].astype(np.float32)

    def compare(self, words: list[bytes]) -> np.ndarray:
        """Kernel of each word with each landmark."""
        parts = [self._counts(words[k:k + 1_000]) @ self.rows.T for k in range(0, len(words), 1_000)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.rows)), np.float32)

    def weights(self, w: np.ndarray) -> np.ndarray:
        """One weight per triple for a machine with weight ``w`` on each landmark."""
        folded = np.zeros(1 << 18, np.float32)
        folded[self.numbers] = w @ self.rows
        return folded


def _joined(words: list[bytes]) -> np.ndarray:
    """Letter codes of words with a blank before each."""
    return np.frombuffer(b"\0" + b"\0".join(words), np.uint8).astype(np.int32)


def _features(worst: np.ndarray, bad: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(worst)), np.clip(worst, -2, 2), np.log1p(bad), np.log1p(100 * bad / np.maximum(words, 1))], axis=1)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # per letter triple
    bias: float
    judge: np.ndarray  # of a document's features

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: 1, its worst word's value, its number of bad words, and that per word."""
        blank, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        spaced = pc.binary_join_element_wise(blank, texts.cast(pa.large_string()).fill_null(""), nothing)
        data, offsets = text_bytes(spaced)
        worst, bad, words = np.full(len(texts), -2.0), np.zeros(len(texts)), np.zeros(len(texts))
        at = 0
        while at < len(data):
            to = at + _PIECE
            if to < len(data):  # cut before a blank that stands between words
                cuts = np.flatnonzero(_CODES[data[at + 1:to]] == 0)
                while not len(cuts) and to < len(data):
                    to += _PIECE
                    cuts = np.flatnonzero(_CODES[data[at + 1:to]] == 0)
                to = at + 1 + int(cuts[-1]) if len(cuts) else len(data)
            starts, values = word_values(_codes(data[at:to]), self.weights)
            owner = np.searchsorted(offsets, starts + at, "right") - 1
            values = values + self.bias
            np.maximum.at(worst, owner, values)
            np.add.at(bad, owner, values > 0)
            np.add.at(words, owner, 1)
            at = to
        return _features(worst, bad, words)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.judge, -30, 30)))


def insult_stems(toxic: list[list[bytes]], clean: list[list[bytes]]) -> list[bytes]:
    """Word beginnings that stand in far more toxic texts than chance allows, best first.

    Copies of one text are little evidence, so a beginning counts once for each word that it
    follows, and not more often than it has texts.
    """
    begins = lambda word: [word[:k] for k in range(3, min(len(word), 10) + 1)]
    stems = lambda words: {s for w in set(words) for s in begins(w)}
    often = {s: n for s, n in Counter(s for words in toxic for s in stems(words)).items() if n >= 3}
    against = Counter(s for words in clean for s in stems(words) & often.keys())
    follows: dict[bytes, set[bytes]] = {s: set() for s in often}
    for words in toxic:
        for before, word in zip([b"", *words], words):
            for stem in begins(word):
                if stem in follows:
                    follows[stem].add(before)
    share = len(toxic) / max(len(toxic) + len(clean), 1)
    evidence = {}
    for stem, n in often.items():
        n, other = min(n, len(follows[stem])), against[stem]
        if n > (n + other) * share:  # log likelihood ratio against texts drawn without regard to the stem
            evidence[stem] = n * np.log(n / ((n + other) * share)) + (
                other * np.log(other / ((n + other) * (1 - share))) if other else 0)
    chosen: list[bytes] = []
    for stem in sorted((s for s in evidence if evidence[s] >= EVIDENCE), key=lambda s: (-evidence[s], -len(s), s)):
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def _machine(vectors: np.ndarray, signs: np.ndarray, costs: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(vectors.shape[1])
    for _ in range(30):
        near = signs * (vectors @ w) < 1
        scaled = vectors[near] * costs[near, None]
        new = np.linalg.solve(scaled.T @ vectors[near] + ridge * np.eye(len(w)), scaled.T @ signs[near])
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w


def fit_toxicity(texts: Iterable[tuple[str, int]], seed: int = 0) -> ToxicityModel:
    """A model from texts with their labels, which are read one by one.

    If no word stands out in the toxic texts, every text gets the score of their share.
    """
    numbers: dict[bytes, int] = {}
    rows, labels = [], []
    for text, label in texts:
        words = _codes(np.frombuffer(b" " + text.encode() + b" ", np.uint8)).astype(np.uint8).tobytes().split(b"\0")
        rows.append(np.array([numbers.setdefault(w, len(numbers)) for w in words if w], np.int32))
        labels.append(label)
    labels, known = np.array(labels, int), list(numbers)
    spelled = lambda label: [[known[i] for i in row] for row, y in zip(rows, labels) if y == label]
    stems = insult_stems(spelled(1), spelled(0))
    share = labels.mean() if len(labels) else 0.0
    if not stems:
        flat = np.array([np.log((share + 1e-3) / (1 - share + 1e-3)), 0, 0, 0])
        return ToxicityModel(np.zeros(1 << 18, np.float32), -1.0, flat)
    random = np.random.default_rng(seed)
    in_clean = np.zeros(len(known), np.int64)
    for row, y in zip(rows, labels):
        if not y:
            in_clean[np.unique(row)] += 1
    insults = np.array([w.startswith(tuple(stems)) for w in known])
    good = np.flatnonzero(~insults & (in_clean > 0))
    spell = lambda chosen: [known[i] for i in chosen]
    pick = lambda of, n: random.permutation(of)[:n]
    landmarks = Landmarks(stems + spell(pick(good, max(LANDMARKS - len(stems), LANDMARKS * 2 // 3))))
    values, axes = np.linalg.eigh((landmarks.rows @ landmarks.rows.T).astype(float))
    root = axes / np.sqrt(np.maximum(values, 1e-6))
    vectors = lambda words: np.hstack([landmarks.compare(words) @ root, np.ones((len(words), 1))])
    # Stems with marks between all letters or with one more letter stand for disguised insults.
    disguised = [form for s in stems if len(s) > 3 for form in (
        bytes([63]).join(s[k:k + 1] for k in range(len(s))),
        *(s[:k] + bytes([random.choice([24, 17, 26, 63])]) + s[k:] for k in range(2, len(s) - 1)))]
    bad = pick(np.flatnonzero(insults), 20_000)
    toxic = vectors(spell(bad) + disguised * max(1, len(bad) // (10 * len(disguised) + 1)))
    often = good[np.argsort(-in_clean[good], kind="stable")[:300]]
    clean = vectors(spell(pick(good, 20_000)) + spell(often) * 30)
    for _ in range(ROUNDS):
        signs = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
        costs = np.repeat([100 / len(toxic), 1000 / len(clean)], [len(toxic), len(clean)])
        w = _machine(np.vstack([toxic, clean]), signs, costs)
        weights = landmarks.weights((root @ w[:-1]).astype(np.float32))
        found = word_values(_joined(known), weights)[1] + w[-1]
        # Each text's worst word is its example; words of clean texts are no insults.
        worst = [row[np.argmax(found[row])] for row in rows if len(row)]
        kinds = [y for row, y in zip(rows, labels) if len(row)]
        witnesses = [i for i, y in zip(worst, kinds) if y and found[i] > 0 and not in_clean[i]]
        mistaken = [i for i, y in zip(worst, kinds) if not y and not insults[i]] + good[np.argsort(-found[good])[:5_000]].tolist()
        toxic = np.vstack([toxic, vectors(spell(witnesses))])
        clean = np.vstack([clean, vectors(spell(mistaken))])
    worst = np.array([found[row].max() if len(row) else -2.0 for row in rows])
    bad = np.array([(found[row] > 0).sum() for row in rows])
    seen, judge = _features(worst, bad, np.array([len(row) for row in rows])), np.zeros(4)
    for _ in range(50):  # logistic regression by Newton steps
        p = 1 / (1 + np.exp(-np.clip(seen @ judge, -30, 30)))
        judge += np.linalg.solve((seen * (p * (1 - p))[:, None]).T @ seen + 0.1 * np.eye(4), seen.T @ (labels - p) - 0.1 * judge)
    return ToxicityModel(weights, float(w[-1]), judge)


def training_texts(docs: DataFrame, labels: DataFrame, usable: Column, most: int = TRAINING_TEXTS) -> Iterator[tuple[str, int]]:
    """A fixed sample of at most ``most`` labelled texts of each class among the ``usable`` ids.

    Of rows that share an id, one is drawn.  Texts come whole and part by part.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(usable & F.col("toxic").isin(0, 1))
    drawn = docs.where("text IS NOT NULL").select("doc_id").join(known, "doc_id").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    ids = saved(drawn.where("toxic = 1").orderBy(order, "doc_id").limit(most).unionByName(
        drawn.where("toxic = 0").orderBy(order, "doc_id").limit(most)), "toxicity_sample")
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(ids, "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    # In a fixed order, so that the model does not depend on how the rows are dealt.
    return ((r["text"], r["toxic"]) for r in saved(texts.orderBy("doc_id"), "toxicity_texts").orderBy("doc_id").toLocalIterator())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity score (0 to 1) of every row; a null text counts as empty.

    Texts are scored whole, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(shared.value.score(batch.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of all documents; a third of the ids is held out of the training."""
    docs, labels = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_toxicity(training_texts(docs, labels, ~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
