"""Token counts of documents by greedy longest-match word pieces.

The vocabulary becomes a trie whose failure links say where matching goes on after the
longest piece so far is cut off, and how many pieces that cuts.  One walk over a word's
letters therefore counts its pieces, in time linear in its length, and builds none.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kasbook.llm.words import WORDS
from kasbook.sources.tables import table_path

CACHE_WORDS = 500_000


class PieceCounter:
    """Counts the pieces of words for one vocabulary.

    ``first`` holds the pieces that may begin a word and ``later`` those that continue it.
    A word that cannot be cut into pieces counts as one unknown token.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]  # trie nodes; 0 begins a word, 1 continues it
        self.piece, parent = [False, False], [(-1, ""), (-1, "")]
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                node = root
                for letter in piece:
                    if letter not in self.next[node]:
                        self.next[node][letter] = len(self.next)
                        self.next.append({})
                        self.piece.append(False)
                        parent.append((node, letter))
                    node = self.next[node][letter]
                self.piece[node] |= node > 1
        # For a node: where to go on when no letter follows, and how many pieces that pops.
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0, 1]
        while level:
            level = [n for at in level for n in self.next[at].values()]
            for node in level:
                if self.piece[node]:
                    self.fail[node], self.popped[node] = 1, 1
                    continue
                at, letter = parent[node]
                pops, at = self.popped[at], self.fail[at]
                while at >= 0 and letter not in self.next[at]:
                    pops, at = pops + self.popped[at], self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.next[at][letter], pops

    def count(self, word: str) -> int:
        """Pieces of ``word`` under greedy longest match; 1 if it has letters no piece covers."""
        node, pieces = 0, 0
        for letter in word:
            while letter not in self.next[node]:
                pieces, node = pieces + self.popped[node], self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][letter]
        while node != 1:
            pieces, node = pieces + self.popped[node], self.fail[node]
            if node < 0:
                return 1
        return pieces


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def read_vocabulary(path: str) -> tuple[list[str], list[str]]:
    """First and later pieces of a byte-level vocabulary file, where a marked blank begins a word."""
    with open(path, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    blank = byte_letters()[32]
    return [p[1:] for p in pieces if p[:1] == blank and len(p) > 1], [p for p in pieces if p[:1] != blank]


def count_tokens(docs: DataFrame, vocabulary: tuple[list[str], list[str]]) -> DataFrame:
    """Words and word pieces of every document; a null or empty text has none.

    Every piece list holds all single bytes, so each word can be cut.  Rows with equal ids
    each give a row, and other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = byte_letters()
        first, later = vocabulary
        counter, known = PieceCounter([*first, *letters.values()], [*later, *letters.values()]), {}
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = WORDS.findall(text.as_py() or "")
                total = 0
                for word in words:
                    n = known.get(word)
                    if n is None:
                        if len(known) >= CACHE_WORDS:
                            known.clear()
                        n = counter.count(word if word.isascii() and word.isprintable()
                                          else "".join(map(letters.__getitem__, word.encode())))
                        known[word] = n
                    total += n
                n_words.append(len(words))
                n_tokens.append(total)
            yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                                  ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_words bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents for the vocabulary file (default: in TOKENIZER_DIR)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(table_path(folder, "documents")), read_vocabulary(path))
