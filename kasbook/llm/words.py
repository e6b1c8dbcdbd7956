"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z.  Two different words share a hash with a chance
of about 2**-64.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 19  # bytes hashed at a time
_powers = [np.ones(0, np.uint64), np.ones(0, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, in order, and where each text's words begin."""
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    data, offsets = text_bytes(texts)
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    # A text border ends a word even where no blank stands between two texts.
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(int(np.searchsorted(ends, starts[at] + _PIECE, "right")), at + 1)
        low = int(starts[at])
        size = int(ends[to - 1]) - low
        up, down = _power_tables(max(size + 1, _PIECE + 1))
        sums = np.zeros(size + 1, np.uint64)
        letters = _LOWER[data[low:low + size]].astype(np.uint64) + np.uint64(1)
        np.cumsum(letters * up[:size], out=sums[1:])
        hashes[at:to] = (sums[ends[at:to] - low] - sums[starts[at:to] - low]) * down[starts[at:to] - low]
        at = to
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; fewer words count as one run, none as no run."""
    runs = max(len(words) - size + 1, min(len(words), 1))
    out = np.zeros(runs, np.uint64)
    for k in range(min(size, len(words))):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k:k + runs]
    return mix(out + np.uint64(min(size, len(words))))
