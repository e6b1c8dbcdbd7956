"""Packing of made-up documents into sequences of fixed length."""

import math
import os
import random

import numpy as np
import pytest

from kasbook.llm import packing

SCHEMA = "doc_id bigint, text string, row string, piece string, length string, sequence_id string"


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer()


def test_words_have_the_ids_of_the_whole_text(tokenizer):
    from tokenizers import Tokenizer

    whole, words = Tokenizer.from_str(tokenizer), packing.WordTokens(tokenizer)
    r = random.Random(3)
    letters = "aB1'sé ́̈ \n  Σς한ㅏ<|>İ̸ﬁ.,!"
    texts = ["", "It's 12.5% of Straße, isn't it?", "a<|endoftext|>b <|startoftext|>"] + [
        "".join(r.choice(letters) for _ in range(r.randint(1, 30))) for _ in range(2_000)]
    ids, begins = words.encode([t.encode() for t in texts])
    for text, at, to in zip(texts, begins[:-1], begins[1:]):
        assert ids[at:to].tolist() == whole.encode(text, add_special_tokens=False).ids + [packing.END_TOKEN]


def test_words_of_equal_letters_are_cut_once(tokenizer):
    words = packing.WordTokens(tokenizer)
    ids, _ = words.encode([b"Harbour harbour, HARBOUR. harbour", b"harbour."])
    assert words._part.cache_info().misses == 3  # the letters and two marks
    assert ids.tolist() == [i for text in ("Harbour harbour, HARBOUR. harbour", "harbour.")
                            for i in words.tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_TOKEN]]


def test_packed_sequences_hold_every_document_whole(spark, tokenizer):
    r = random.Random(1)
    texts = {k: " ".join(r.choice(["one", "two.", "déjà", "x"]) for _ in range(r.choice([0, 3, 40, 900]))) for k in range(60)}
    rows = [(k, t, "r", "p", "n", "s") for k, t in texts.items()] + [(99, None, None, None, None, None), (3, texts[3], *"rpns"), (None, "two", *"rpns")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    packed = packing.pack_pieces(packing.token_pieces(docs, tokenizer, most=256), capacity=256).cache()
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.packed_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 256
    found = {}
    for p in packed.collect():
        part = sequences[p["sequence_id"]][p["offset"]:p["offset"] + p["length"]]
        assert part.tobytes() == p["ids"] and len(part) == p["length"]
        found.setdefault(p["doc_id"], []).append((p["piece"], p["start"], part))
    words = packing.WordTokens(tokenizer)
    for k, text in {**texts, 99: "", None: "two"}.items():
        times = 2 if k == 3 else 1
        whole = words.encode([text.encode()])[0]
        cuts = range(0, len(whole), 256)
        assert sorted((n, s) for n, s, _ in found[k]) == sorted([(i, at) for i, at in enumerate(cuts)] * times)
        assert all((part == whole[s:s + 256]).all() for _, s, part in found[k])
    assert sum(map(len, sequences.values())) == sum(p["length"] for p in packed.collect())


@pytest.mark.parametrize("block", [100, 10_000], ids=["many blocks", "one block"])
def test_few_sequences_and_other_columns_stay(spark, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_PIECES", block)
    r = random.Random(5)
    lengths = [r.choice([r.randint(1, 60), r.randint(1, 1_000), 1_000, 1_200]) for _ in range(400)] + [None]
    pieces = spark.createDataFrame([(n, "x", k, "old") for k, n in enumerate(lengths)], "length int, row string, block int, offset string")
    packed = packing.pack_pieces(pieces, capacity=1_000).collect()
    assert sorted(p["block"] for p in packed) == list(range(401)) and {p["row"] for p in packed} == {"x"}
    sequences = {}
    for p in packed:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"] or 0))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert len(parts) == 1 or sum(n for _, n in parts) <= 1_000
    full = sum(1 for n in lengths if n and n >= 1_000)
    least = full + math.ceil(sum(n for n in lengths if n and n < 1_000) / 1_000)
    assert least <= len(sequences) <= least + 1


def test_evolution_beats_random_packings():
    r = np.random.default_rng(0)
    lengths = r.integers(200, 500, 300)
    first = min(-packing._fitness(packing._best_fit(np.empty(300, np.int64), r.permutation(300), lengths, np.zeros(0, np.int64), 1_000),
                                  lengths)[0] for _ in range(4))
    population = []
    for seed in range(4):
        population = packing.evolve(lengths, population, 1_000, seed)
        assert all(np.bincount(p, lengths).max() <= 1_000 for p in population)
    assert -packing._fitness(population[0], lengths)[0] < first


def test_no_pieces(spark, tokenizer):
    assert packing.pack_pieces(packing.token_pieces(spark.createDataFrame([], SCHEMA), tokenizer)).count() == 0
