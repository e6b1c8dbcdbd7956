"""Stretches of a document in which a sequence of words repeats over and over.

A run is a stretch of words that equals itself moved by its period, for at least three periods
and 24 words, and that no neighbouring word extends.  All runs of a text are found:

1. Only suffixes that begin at sampled places are sorted.  The places follow a difference
   cover, so any two places of a text reach two sampled ones after the same few words.
2. How far two places agree is then known from those few words and from the least common
   beginning between two sorted samples (a sparse table of minima).
3. For each period the text is looked at in steps of that period only.  Two neighbouring steps
   with the same word are extended to both sides; the steps over all periods add up to
   n log n for n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasbook.llm.texts import text_slices

LEAST_WORDS, LEAST_REPEATS = 24, 3

# A perfect difference cover: every difference modulo 57 lies between two of these numbers.
COVER_STEP = 57
COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])

_IN_COVER = np.isin(np.arange(COVER_STEP), COVER)
# Words from two places, given modulo the step, to the nearest pair of sampled places.
_TO_SAMPLE = np.array([[next(k for k in range(COVER_STEP) if _IN_COVER[(a + k) % COVER_STEP] and _IN_COVER[(b + k) % COVER_STEP])
                        for b in range(COVER_STEP)] for a in range(COVER_STEP)])


class CommonExtensions:
    """How many words agree from any two places of a sequence on.

    ``words`` are positive numbers.  The last one must be unlike all others, as must be each
    number that separates two texts.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        steps = np.arange(0, len(words), COVER_STEP)
        self.samples = (steps[:, None] + COVER).ravel()
        self.samples = self.samples[self.samples < len(words)]
        padded = np.concatenate([words, np.zeros(COVER_STEP, words.dtype)]).astype(">u4")
        blocks = np.lib.stride_tricks.sliding_window_view(padded, COVER_STEP)[self.samples]
        order, levels = self._sort(blocks)
        self.rank = np.zeros(len(words), np.int64)
        self.rank[self.samples[order]] = np.arange(len(order))
        self.minima = [self._common(order[:-1], order[1:], blocks, levels)]
        while 2 << (len(self.minima) - 1) <= len(self.minima[0]):
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _sort(self, blocks: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Order of the sampled suffixes, and names of their first 1, 2, 4, ... blocks.

        A block's end is a sampled place again, so names of twice the length join two names.
        """
        keys = np.ascontiguousarray(blocks).view(f"S{4 * COVER_STEP}").ravel()
        levels, stride = [], len(COVER)
        while True:
            order = np.argsort(keys, kind="stable")
            names = np.empty(len(keys), np.int64)
            names[order] = np.cumsum(np.append(False, keys[order][1:] != keys[order][:-1]))
            levels.append(names)
            if names[order[-1]] == len(names) - 1:
                return order, levels
            following = np.zeros(len(names), np.int64)
            following[:len(names) - stride] = names[stride:] + 1
            keys, stride = names * (len(names) + 1) + following, 2 * stride

    def _common(self, a: np.ndarray, b: np.ndarray, blocks: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words that two sampled suffixes, given by number, have in common at their beginning."""
        length = np.zeros(len(a), np.int64)
        a, b = a.copy(), b.copy()
        for level in range(len(levels) - 1, -1, -1):
            same = np.flatnonzero(levels[level][a] == levels[level][b])
            length[same] += COVER_STEP << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        return length + np.argmax(blocks[a] != blocks[b], axis=1)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words that agree from ``a`` and ``b`` on; the two places must differ."""
        distance = _TO_SAMPLE[a % COVER_STEP, b % COVER_STEP]
        length, open_ = distance.copy(), np.arange(len(a))
        for k in range(COVER_STEP):
            open_ = open_[distance[open_] > k]
            differ = self.words[a[open_] + k] != self.words[b[open_] + k]
            length[open_[differ]] = k
            open_ = open_[~differ]
        through = np.flatnonzero(length == distance)
        x, y = self.rank[a[through] + distance[through]], self.rank[b[through] + distance[through]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here = level == k
            length[through[here]] += np.minimum(self.minima[k][low[here]], self.minima[k][high[here] - (1 << int(k))])
        return length


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts joined by separators, by start and period.

    ``longest`` is the number of words of the longest text; see :class:`CommonExtensions` for
    the separators.
    """
    starts, periods = [], []
    for period in range(1, longest // LEAST_REPEATS + 1):
        same = words[:-period:period] == words[period::period]
        # A run is long enough for two neighbouring steps.
        found = np.flatnonzero(same[:-1] & same[1:]) * period
        if len(found):
            starts.append(found)
            periods.append(np.full(len(found), period))
    if not starts:
        return (np.zeros(0, np.int64),) * 3
    at, period = np.concatenate(starts), np.concatenate(periods)
    ahead = CommonExtensions(words)(at, at + period)
    # A separator in front ends the way back.
    back = CommonExtensions(np.append(words[::-1], words.max() + 1))(len(words) - at, len(words) - at - period)
    start, length = at - back, back + ahead + period
    long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    # The same stretch is also found at multiples of its period, which come later.
    order = np.lexsort((period[long], length[long], start[long]))
    runs = np.stack([start[long], length[long], period[long]])[:, order]
    first = np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[:runs.shape[1]]
    runs = runs[:, first]
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def _runs_of_texts(texts: list[bytes]) -> tuple[list[list[dict]], list[str]]:
    """The runs of each text, and each text with every run cut to its first period."""
    numbers: dict[bytes, int] = {}
    split = [text.split() for text in texts]
    begins = np.cumsum([0, *(len(words) + 1 for words in split)])
    joined = np.empty(begins[-1], np.int64)
    for at, words in zip(begins, split):
        joined[at:at + len(words)] = [numbers.setdefault(word, len(numbers) + 1) for word in words]
    joined[begins[1:] - 1] = len(numbers) + 1 + np.arange(len(texts))
    start, length, period = find_runs(joined, max(map(len, split)))
    owner = np.searchsorted(begins, start, "right") - 1
    edges = np.zeros(len(joined) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges)[:-1] == 0
    runs: list[list[dict]] = [[] for _ in texts]
    for k, s, n, p in zip(owner.tolist(), (start - begins[owner]).tolist(), length.tolist(), period.tolist()):
        runs[k].append({"start": s, "length": n, "period": p})
    shorter = [b" ".join([w for w, keep in zip(words, kept[at:at + len(words)].tolist()) if keep] if found else words).decode()
               for words, found, at in zip(split, runs, begins)]
    return runs, shorter


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``runs`` (start, length, period in words) and ``collapsed`` text of every row of ``docs``.

    ``collapsed`` keeps of each run the first period and joins the words by single spaces.  A null
    or empty text has no runs and an empty ``collapsed``.  Rows with equal ids each give a row,
    and columns other than doc_id and text are not read.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in batches:
            for rows, texts in text_slices(batch, 1):
                runs, shorter = _runs_of_texts(texts)
                yield pa.record_batch([rows.column(0), pa.array(runs, pa.list_(run)), pa.array(shorter, pa.string())],
                                      ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row: number of runs, the run with most repeats, and digests of all runs and of the collapsed text.

    Ties go to the earliest run, then to the shortest period; without runs the four columns of
    the run are null.
    """
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    # Runs come by start and period, so the first of equal ones stays.
    best = F.aggregate("runs", F.col("runs")[0], lambda top, r: F.when(more(r, top), r).otherwise(top))
    found = periodic_runs(docs).withColumn("best", F.when(F.size("runs") > 0, best))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
