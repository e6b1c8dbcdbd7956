"""Format conversations as prefix trees of tokens for training.

Conversations that share their first turns are merged: a shared turn's tokens stand once in
a sequence, depth first, followed by the turns that branch off.  Each segment says at which
position its tokens count on from its ancestors and which intervals of the sequence are its
ancestors, so attention can be limited to the conversation that a token belongs to.

A turn reads ``### <role>`` line feed, text, ``</turn>`` line feed.  Inside roles and texts a
backslash stands before every backslash, ``#`` and ``<``, and in roles before a line feed, so
no text can look like a mark and reading back is exact.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD, MIDDLE, TAIL = "### ", "\n", "</turn>\n"
TURN = re.compile(re.escape(HEAD) + r"((?:\\.|[^\\\n])*+)" + MIDDLE + r"((?:\\.|[^\\<]++)*+)" + TAIL, re.DOTALL)
SEQUENCE_TOKENS = 32_768
SEQUENCE_CONVERSATIONS = 1_024
# How the byte-level vocabulary splits a text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded in pieces: the split pattern fails on runs of millions of spaces.
PIECE_CHARS = 50_000
INTERVALS = "array<struct<start:int,end:int>>"
PACKED = (
    "tokens array<int>, segments array<struct<start:int,end:int,position:int,loss_start:int,loss_end:int,"
    f"ancestors:{INTERVALS}>>, leaves array<struct<conv_id:bigint,segment:int>>"
)


def escape(text: str, marks: str = r"[\\#<]") -> str:
    return re.sub(marks, r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def load_tokenizer(path: str | None = None) -> str:
    """Text of a byte-level vocabulary's rank file (default: byte_bpe_50k.tiktoken in TOKENIZER_DIR)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def _tokenizer(ranks: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("conversations", pat_str=WORDS, special_tokens={},
                             mergeable_ranks={b64decode(token): int(rank) for token, rank in pairs})


class _Turns:
    """Encodes turns as the tokens of their head, text and tail."""

    def __init__(self, ranks: str):
        self.model = _tokenizer(ranks)
        self.tail = self.encode(TAIL)
        self.head = lru_cache(1_024)(lambda role: self.encode(HEAD + escape(role, r"[\\#<\n]") + MIDDLE))

    def encode(self, text: str) -> list[int]:
        return [t for i in range(0, len(text), PIECE_CHARS) for t in self.model.encode_ordinary(text[i:i + PIECE_CHARS])]

    def __call__(self, turn: tuple[str, str]) -> tuple[list[int], list[int], list[int]]:
        return self.head(turn[0]), self.encode(escape(turn[1])), self.tail


class _Sequence:
    """One packed sequence under construction; conversations arrive in the order of their turns."""

    def __init__(self):
        self.tokens, self.segments, self.leaves = [], [], []
        self.path: list[int] = []  # segments of the last conversation's turns

    def add(self, conv_id: int | None, roles: list[str], parts: list[tuple], shared: int, trained: str) -> None:
        """Add a conversation whose first ``shared`` turns are those of the one before."""
        del self.path[shared:]
        for role, (head, text, tail) in zip(roles[shared:], parts[shared:]):
            above = [self.segments[k] for k in self.path]
            start = len(self.tokens)
            body = start + len(head)
            self.tokens += head
            self.tokens += text
            self.tokens += tail
            self.segments.append({
                "start": start, "end": len(self.tokens), "position": sum(s["end"] - s["start"] for s in above),
                "loss_start": body, "loss_end": body + (len(text) if role == trained else 0),
                "ancestors": [{"start": s["start"], "end": s["end"]} for s in above],
            })
            self.path.append(len(self.segments) - 1)
        self.leaves.append({"conv_id": conv_id, "segment": self.path[-1]})


def _shared(one: list, other: list) -> int:
    """How many first turns are equal."""
    return next((n for n, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def pack_conversations(conversations: DataFrame, tokenizer: str, trained: str = "assistant",
                       limit: int = SEQUENCE_TOKENS, most: int = SEQUENCE_CONVERSATIONS) -> DataFrame:
    """Sequences of merged conversations with position and attention data (schema ``PACKED``).

    Conversations are sorted by their turns, so those with a common start are neighbours,
    and are cut into sequences of at most ``limit`` tokens and ``most`` conversations (which
    bounds a row however many conversations are equal).  A tree that is longer goes on in the
    next sequence, which repeats the turns it needs; so does a tree that meets the end of a
    partition.  A single longer conversation has a sequence of its own.

    A null role or text counts as empty.  Turns sort by number, then role and text; copies
    of a turn stay.  Each row without a conversation id is a conversation of its own.  Other
    columns are not read.
    """
    clean = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = conversations.select(F.col("conv_id").cast("bigint"), F.struct("turn", clean("role"), clean("text")).alias("t"))
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone")
    whole = rows.groupBy("conv_id", alone).agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = _Turns(tokenizer), _Sequence()
        names = ["tokens", "segments", "leaves"]
        types = [pa.list_(pa.int32()), segment_type, leaf_type]
        done = lambda s: pa.record_batch([pa.array([v], t) for v, t in zip((s.tokens, s.segments, s.leaves), types)], names)
        before, parts = [], []  # the last conversation and its tokens, turn by turn
        for batch in batches:
            for conv_id, turns in zip(batch.column(0), batch.column(1)):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                shared = _shared(before, turns)
                parts = parts[:shared] + [encode(turn) for turn in turns[shared:]]
                before = turns
                added = sum(len(part) for turn in parts[shared:] for part in turn)
                if sequence.leaves and (len(sequence.tokens) + added > limit or len(sequence.leaves) >= most):
                    yield done(sequence)
                    sequence, shared = _Sequence(), 0
                sequence.add(conv_id.as_py(), [role for role, _ in turns], parts, shared, trained)
        if sequence.leaves:
            yield done(sequence)

    interval = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    segment_type = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "position", "loss_start", "loss_end")]
                                      + [("ancestors", interval)]))
    leaf_type = pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", pa.int32())]))
    # The id is part of the order, so even copies of one conversation spread over partitions.
    return whole.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id").mapInArrow(pack, PACKED)


def read_conversations(packed: DataFrame, tokenizer: str) -> DataFrame:
    """Conversations read back from packed sequences.

    Gives conv_id, the turns (role, text), the formatted text's length in code points and the
    texts under the loss mask, all from the tokens that a conversation's last turn attends to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for tokens, segments, leaves in zip(*(c.to_pylist() for c in batch.columns)):
                decode = lambda a, b: model.decode(tokens[a:b])
                texts, losses = {}, {}  # by the start of the segment
                for s in segments:
                    trained = decode(s["loss_start"], s["loss_end"])
                    text = decode(s["start"], s["loss_start"]) + trained + decode(s["loss_end"], s["end"])
                    texts[s["start"]] = len(text), [
                        {"role": unescape(role), "text": unescape(body)} for role, body in TURN.findall(text)]
                    losses[s["start"]] = unescape(trained)
                for leaf in leaves:
                    last = segments[leaf["segment"]]
                    starts = [a["start"] for a in last["ancestors"]] + [last["start"]]
                    rows.append((leaf["conv_id"], [turn for a in starts for turn in texts[a][1]],
                                 sum(texts[a][0] for a in starts), [losses[a] for a in starts if losses[a]]))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([
                pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.list_(pa.string()))],
                ["conv_id", "turns", "formatted_chars", "loss_texts"])

    return packed.mapInArrow(read, "conv_id bigint, turns array<struct<role:string,text:string>>, "
                                   "formatted_chars bigint, loss_texts array<string>")


def conversation_digests(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Digests of all conversations as read back from their packed form."""
    definition = load_tokenizer(tokenizer)
    read = read_conversations(pack_conversations(conversations, definition), definition)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
