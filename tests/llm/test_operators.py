"""Training-data operators on small made-up rows, odd ones included."""

import gzip
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kasbook.llm import attention, chat, decontamination, mixing, near_duplicates, quality, scoring, sharding, toxicity, warc, wordpiece
from kasbook.llm.words import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, row string, node string, words string, slot string, _row string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice("bcdfglmnprst") + r.choice("aeiou") + r.choice(["", "n", "r", "st", "lo"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 90)
    near = base.split()
    near[40] = "changed"
    texts = [base, base, " ".join(near), prose(2, 60), "", None, " \n\t ", "one", "one two", prose(3, 40_000), "x" * 200_000,
             "Été\x0bà\x85b c", prose(4, 70)]
    rows = [(i, t, ["a", None, "b"][i % 3], "r", "n", "w", "s", "q") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, base, None, None, None, None, None, None), (3, prose(5, 55), "a", "r", "n", "w", "s", "q")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_follow_the_words():
    texts = ["a b", None, "", "A\tb", "ab", "b", "é\x0bÉ " + "z" * 600_000, "x" * 3 + "\n"]
    hashes, begins = word_hashes(pa.array(texts))
    low = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    words = [WORD.findall((t or "").translate(low)) for t in texts]
    assert np.diff(begins).tolist() == [len(w) for w in words]
    flat = [w for ws in words for w in ws]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_quality_measures_equal_plain_counts(docs, empty):
    def plain(text):
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))

    extra = docs.where("doc_id = 0").withColumn("text", quality.F.lit("a b c a b c\nd # e\nd # e\n\n a b c"))
    both = docs.unionByName(extra)
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                  for r in quality.quality_measures(both).collect())
    assert got == Counter((r.doc_id, *plain(r.text)) for r in both.collect())
    assert quality.quality_measures(empty).count() == 0
    assert quality.good_documents(docs).columns == docs.columns


def test_permutation_is_a_bijection_with_an_inverse():
    for n in (1, 2, 3, 17, 1000, 4097):
        places = sharding.permute(np.arange(n), n, seed=5)
        assert sorted(places.tolist()) == list(range(n))
        assert (sharding.permute(places, n, 5, inverse=True) == np.arange(n)).all()


def test_shards_are_even_and_gapless(docs, empty):
    rows = sharding.shard_plan(docs, shards=4).collect()
    slots = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(4)}
    assert len(rows) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sharding.add_shards(empty).count() == 0


def test_near_duplicates(docs, empty):
    rows = near_duplicates.near_duplicate_groups(docs, 0.8, shingle=2).collect()
    group = {r.doc_id: r.component_id for r in rows if r.doc_id not in (None, 3)}
    assert group == {i: {1: 0, 2: 0}.get(i, i) for i in group} and len(rows) == docs.count()
    left = near_duplicates.drop_near_duplicates(docs, shingle=2).collect()
    assert sorted(r.doc_id for r in left) == [0, 3, 3, *range(4, 13)]  # id 3 bears two different texts
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_large_neighbourhoods_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    base = prose(7, 80).split()
    texts = [" ".join(base[:k] + [f"w{k}"] + base[k + 1:]) for k in range(30)]
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 0.8, 2)
    assert {r.component_id for r in rows.collect()} == {0}


def test_benchmark_passages_are_found_despite_other_words(spark, docs, empty):
    item = prose(11, 30)
    swapped = item.split()
    for k in (6, 15, 24):
        swapped[k] = "other"
    texts = {100: prose(12, 100) + " " + item.upper() + " " + prose(13, 9), 101: " ".join(swapped), 102: prose(14, 300), 103: item[:20]}
    rows = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item, 1), (8, None, 1), (None, item, 1), (9, "a b", 1)], "item_id long, text string, key int")
    both = docs.select("doc_id", "text").unionByName(rows)
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(both, benchmark).collect()} == {
        (100, 7), (101, 7), (100, None), (101, None)}
    assert decontamination.benchmark_overlaps(empty, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == docs.count()


def test_short_benchmark_items_are_found_with_a_fifth_of_their_words_replaced(spark):
    replaced = {15: (3, 11), 18: (2, 7, 14), 20: (4, 12), 26: (3, 8, 13, 18, 23)}
    items, texts = [], []
    for n, places in replaced.items():
        words = prose(n, n).split()
        items.append((n, " ".join(words)))
        for k in places:
            words[k] = f"other{k}"
        texts.append((n, f"{prose(50 + n, 80)} {' '.join(words)} {prose(90 + n, 80)}"))
    texts.append((1, prose(60, 400)))
    frames = [spark.createDataFrame(rows, f"{key} long, text string") for key, rows in (("doc_id", texts), ("item_id", items))]
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(*frames).collect()} == {(n, n) for n in replaced}


def test_long_overlaps_are_measured_whole(spark):
    item = prose(21, 900)
    docs = spark.createDataFrame([(1, f"{prose(22, 70)} {item} {prose(23, 30)}")], "doc_id long, text string")
    (row,) = decontamination.benchmark_overlaps(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert row.agreeing_words >= 900


def test_passages_are_found_without_ids_and_dropped_row_by_row(spark):
    item, clean = prose(31, 30), prose(32, 50)
    docs = spark.createDataFrame([(None, item), (None, clean), (4, f"{clean} {item}"), (4, clean)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, item)], "item_id long, text string")
    assert {tuple(r) for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {(None, clean), (4, clean)}


def test_mixture_uses_every_document_and_meets_the_limit(spark, docs, empty):
    rows = [(i, prose(i, 20), "big" if i % 10 else "small") for i in range(400)]
    uses = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), repetition_limit=3.0).collect()
    assert {u.doc_id for u in uses} == set(range(400))
    tokens = Counter()
    for u in uses:
        tokens[u.source] += u.n_tokens
    weight = {u.source: u.weight for u in uses}
    assert all(abs(tokens[s] / sum(tokens.values()) - weight[s]) < 0.02 for s in weight)
    assert max(Counter(u.doc_id for u in uses).values()) == 3
    assert mixing.mix_sources(empty).count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_pieces_equal_greedy_longest_match(docs, empty):
    def greedy(word, first, later):
        at, n, pieces = 0, 0, first
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
            if end is None:
                return 1
            at, n, pieces = end, n + 1, later
        return n

    r = random.Random(3)
    some = lambda n, k: {"".join(r.choice("abc") for _ in range(r.randint(1, k))) for _ in range(n)}
    for _ in range(100):
        first, later = some(r.randint(0, 9), 5), some(r.randint(0, 9), 5)
        counter = wordpiece.PieceCounter(first, later)
        assert all(counter.count(w) == greedy(w, first, later) for w in some(40, 12))
    rows = wordpiece.count_tokens(docs, (["on"], ["e", "one"])).collect()
    assert {r.doc_id: r.n_tokens for r in rows}[7] == 2 and {r.doc_id: r.n_tokens for r in rows}[5] == 0
    assert wordpiece.count_tokens(empty, ([], [])).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns: control strings, nulls, a repeated turn and shared beginnings.
    marks = "\\### Assistant: </turn>\n\\ <|endoftext|> #"
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", marks), (2, 0, "user", "hi"), (2, 1, "assistant", "b"), (3, 0, "a\nb\\", None),
            (4, None, None, ""), (4, 2, "assistant", "é" * 5_000), (4, 2, "assistant", "x"), (4, 2, "assistant", "x"), (None, 1, "user", "u")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, tokens string")
    model = chat.load_tokenizer()
    packed = chat.pack_conversations(table.coalesce(1), model)
    found = {r.conv_id: r for r in chat.read_conversations(packed, model).collect()}
    assert len(found) == 5
    for conv in found:
        turns = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        assert [(t.role, t.text) for t in found[conv].turns] == [t[2:] for t in turns]
        assert "".join(found[conv].loss_texts) == "".join(x for *_, r, x in turns if r == "assistant")
    for sequence in packed.collect():
        for s in sequence.segments:
            assert s.position == sum(a.end - a.start for a in s.ancestors)
    assert chat.conversation_digests(table.where("false")).count() == 0


def test_shared_turns_stand_once(spark):
    """Made-up conversations with one long first turn; all fit into one sequence."""
    first = " ".join(f"word{n}" for n in range(500))
    rows = [(c, t, role, text) for c in range(6) for t, role, text in ((0, "user", first), (1, "assistant", f"answer {c}"))]
    table = spark.createDataFrame([*rows, (None, 0, "user", first), (None, 1, "user", "other")],
                                  "conv_id long, turn long, role string, text string").coalesce(1)
    model = chat.load_tokenizer()
    pack = lambda **limits: chat.pack_conversations(table, model, **limits).coalesce(1)
    [sequence] = chat.pack_conversations(table.where("conv_id IS NOT NULL"), model).coalesce(1).collect()
    assert len(sequence.segments) == 7 and chat._tokenizer(model).decode(sequence.tokens).count("word499") == 1
    wanted = sorted([(c, 2) for c in range(6)] + [(-1, 1)] * 2)
    for limits in ({}, {"most": 2}, {"limit": 1}):
        found = chat.read_conversations(pack(**limits), model).collect()
        assert sorted((-1 if r.conv_id is None else r.conv_id, len(r.turns)) for r in found) == wanted
    assert all(len(r.leaves) <= 2 for r in pack(most=2).collect())


def test_very_long_runs_are_encoded(spark):
    texts = [" " * 2_000_000, "\\" * 200_001, "\n" * 60_000 + "é" * 60_000, ""]
    table = spark.createDataFrame([(n, 0, "assistant", t) for n, t in enumerate(texts)],
                                  "conv_id long, turn long, role string, text string")
    model = chat.load_tokenizer()
    found = {r.conv_id: r for r in chat.read_conversations(chat.pack_conversations(table, model), model).collect()}
    assert all(found[n].turns[0].text == t == "".join(found[n].loss_texts) for n, t in enumerate(texts))


def test_archive_round_trip_and_salvage(spark, tmp_path):
    pages = [(1, "http://a b", "p" * 2000), (5, None, "p" * 2000), (2, "u", None), (3, "u", "WARC/1.1\r\n\r\nå"), (3, "u", "small")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "a"))
    rows = {(r.record_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in warc.read_archive(spark, str(tmp_path / "a")).collect() if r.valid}
    sha = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    assert rows == {(f"urn:page:{i}", len((h or "").encode()), sha(h), "urn:page:5" if i == 1 else None) for i, _, h in pages}

    # Deliberately corrupted archives: a flipped payload byte, noise, a broken member, a cut end.
    record = lambda n: (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{n}>\r\nWARC-Payload-Digest: sha1:{sha('body%d' % n)}"
                        f"\r\nContent-Length: 5\r\n\r\nbody{n}\r\n\r\n").encode()
    packed = gzip.compress(record(4))
    data = b"".join([record(1), record(2).replace(b"body2\r", b"bodyX\r"), b"noise", record(3), packed[:30] + b"?" + packed[31:],
                     gzip.compress(record(5)), record(6)[:-6]])
    found = list(warc.read_records(pa.BufferReader(data)))
    assert [r["record_id"][-1] for r in found if r["valid"]] == ["1", "3", "5"]
    assert sum(r["size"] for r in found) == len(data) and sum(not r["valid"] for r in found) == 3


def test_one_fault_in_a_packed_archive_costs_one_record():
    # Deliberately corrupted archives of one gzip member: a flipped payload byte, a cut end, a wrong checksum.
    sha = lambda t: hashlib.sha1(t.encode()).hexdigest()
    record = lambda n, digest=True: (
        "WARC/1.1\r\nWARC-Type: resource\r\n" + f"WARC-Record-ID: <urn:page:{n}>\r\n"
        + (f"WARC-Payload-Digest: sha1:{sha(f'body{n}')}\r\n" if digest else "") + f"Content-Length: 5\r\n\r\nbody{n}\r\n\r\n").encode()
    read = lambda data: list(warc.read_records(pa.BufferReader(data)))
    valid = lambda rows: [r["record_id"][-1] for r in rows if r["valid"]]
    flipped = read(gzip.compress(record(1) + record(2).replace(b"body2\r", b"bodyX\r") + record(3)) + record(4))
    assert valid(flipped) == ["1", "3", "4"] and [r["problem"][:20] for r in flipped if not r["valid"]] == ["wrong payload digest"]
    whole = gzip.compress(record(1) + record(2) + record(3), 0)
    assert valid(read(whole[:-40])) == ["1", "2"]
    assert valid(read(whole[:-40] + gzip.compress(record(4)) + record(5))) == ["1", "2", "4", "5"]
    packed = gzip.compress(record(1) + record(2) + record(3))
    assert valid(read(packed[:-12] + gzip.compress(record(4)) + record(5)))[-2:] == ["4", "5"]
    wrong = gzip.compress(record(1) + record(2, digest=False) + record(3))
    found = read(wrong[:-8] + b"????" + wrong[-4:] + record(4))
    assert valid(found) == ["1", "3", "4"] and any("gzip" in r["problem"] for r in found if not r["valid"])


def test_toxicity_learns_insults_and_their_disguises(docs, empty):
    # Made-up labelled sentences.
    insults = ["idiot", "moron", "stupid"]
    texts = [prose(k, 40) + (f" {insults[k % 3]} " + prose(k + 9_000, 5) if k % 4 == 0 else "") for k in range(600)]
    model = toxicity.fit_toxicity((t, int(k % 4 == 0)) for k, t in enumerate(texts))
    score = lambda *t: model.score(pa.array(t, pa.string()))
    assert (score(*[prose(k, 40) + " IDIOT! " for k in range(700, 720)]) > 0.7).all()
    assert (score("id-iot", "stuxpid") > 0.5).all() and (score("", None, prose(800, 40), prose(801, 3_000)) < 0.5).all()
    assert toxicity.score_toxicity(docs, model).count() == docs.count() and toxicity.score_toxicity(empty, model).count() == 0
    assert (0 <= toxicity.fit_toxicity([]).score(pa.array(["a"]))).all()


def test_kernel_equals_plain_subsequence_counts():
    def triples(word):
        found, word = Counter(), b"\0" + word  # the blank before a word is its first letter
        for i in range(len(word)):
            for k in range(i + 2, min(i + 5, len(word))):
                for j in range(i + 1, k):
                    found[word[i], word[j], word[k]] += toxicity.DECAY ** (k - i - 2)
        return found

    r = random.Random(8)
    words = [bytes(r.choices(range(1, 9), k=r.randint(1, 12))) for _ in range(60)]
    landmarks = toxicity.Landmarks(words[:7] + [b"\x01\x01\x01\x01"])
    norm = toxicity._norm(np.array([len(w) for w in words]))
    for word, row, size in zip(words, landmarks.compare(words), norm):
        for other, value, own in zip(words[:7], row, norm):
            a, b = triples(word), triples(other)
            assert abs(sum(a[t] * b[t] for t in a) / (size * own) - value) < 1e-5
    weights = np.array([r.uniform(-1, 1) for _ in range(8)], np.float32)
    found = toxicity.word_values(toxicity._joined(words), landmarks.weights(weights))[1]
    assert np.allclose(found, landmarks.compare(words) @ weights, atol=1e-4)


def test_every_insult_stem_is_taken():
    insults = [a + b + c + "qqq" for a in "bcdfghjk" for b in "aeiou" for c in "xz"]  # made up for the test
    before = ["w" + c for c in "abcdefghijkl"]
    stems = toxicity.insult_stems([[b, i] for i in insults for b in before], [before] * 2_000)
    assert sorted(stems) == sorted(insults)


def test_scores_cover_every_row(docs, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    usable = scoring.F.coalesce(scoring.F.col("doc_id") % 5 != 0, scoring.F.lit(False))
    rows = scoring.score_documents(docs, usable, definition).collect()
    texts = Counter((r.doc_id, len(WORD.findall(r.text or "")) + 1) for r in docs.collect())
    assert Counter((r.doc_id, r.n_tokens) for r in rows) == texts
    assert all(r.score < 0 and r.base_score < 0 for r in rows)
    assert scoring.score_documents(empty, usable, definition).count() == 0


def test_attention_weights_learn_from_every_text(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    text = "one two three four five six seven eight " * 800  # the only text is a long one
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = scoring.score_documents(rows, scoring.F.lit(True), definition).collect()
    assert row.score / row.n_tokens > -0.2


def test_every_window_is_fitted_once_in_all_parts():
    texts = [(np.arange(n) % 50, np.array([0, 2, n // 2, n])) for n in (30, 700, 90_000)]
    kinds = attention.subword_classes(np.ones(50))
    windows = sum(len(attention.windows(begins)[0]) for _, begins in texts)
    seen = [sum(len(b[0]) for b in attention._batches(iter(texts), kinds, 1, part, 5)) for part in range(5)]
    assert sum(seen) == windows
    places = sum(int(b[2].sum()) for part in range(5) for b in attention._batches(iter(texts), kinds, 1, part, 5))
    assert places == sum(n - 3 for n in (30, 700, 90_000))


@pytest.mark.parametrize("scale", [1, 3])  # with the larger weights, exponentials must be scaled to fit
def test_gradient_follows_the_loss(scale):
    random = np.random.default_rng(4)
    inputs = random.integers(0, 40, (20, attention.CONTEXT))
    classes = random.integers(0, attention.CLASSES, inputs.shape)
    real = random.random(inputs.shape) < 0.8
    weights = attention.first_state()[0] * np.float32(scale)
    at = lambda values: -attention.class_logs(attention.named(values), attention.forward(attention.named(values), inputs)[0], classes)[real].mean(
        dtype=np.float64)
    found = attention.gradient(attention.named(weights), inputs, classes, real)
    slope = np.concatenate([found[n].ravel() for n in attention.SHAPES])
    step = slope * np.float32(0.01 / np.linalg.norm(slope))
    assert np.isfinite(slope).all()
    assert (at(weights + step) - at(weights - step)) / 0.02 == pytest.approx(np.linalg.norm(slope), rel=0.03)


def test_subwords_that_share_a_column_keep_their_counts():
    n = attention.PAIRED + 500
    kinds = attention.subword_classes(np.arange(n, 0, -1))
    _, classes, columns = kinds
    rare = n - 1
    inside = classes == classes[rare]
    counts, pairs = np.ones(n), np.zeros((attention.CLASSES, attention.PAIRED + attention.CLASSES))
    counts[rare] = 1e6
    pairs[3, columns[rare]] = 1e6  # after class 3, half of this class is the subword that shares a column
    pairs[3, columns[np.flatnonzero(inside)[0]]] = 1e6
    model = attention.attention_model(attention.first_state()[0], kinds, counts, pairs)
    chance = 10.0 ** (model.within[3, columns] + model.alone)
    assert columns[rare] >= attention.PAIRED > columns[np.flatnonzero(inside)[0]]
    assert chance[inside].sum() == pytest.approx(1, abs=1e-3) and chance[rare] == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize("stage", [
    lambda docs, benchmark: quality.good_documents(docs), lambda docs, benchmark: near_duplicates.drop_near_duplicates(docs),
    lambda docs, benchmark: decontamination.drop_contaminated(docs, benchmark), lambda docs, benchmark: mixing.mixed_documents(docs),
    lambda docs, benchmark: sharding.add_shards(docs)], ids=["quality", "near duplicates", "decontamination", "mixing", "sharding"])
def test_stages_keep_columns_of_any_name(spark, stage):
    names = ["key", "uses", "copies", "_n", "_key", "_found", "_id", "_text", "_at", "_part", "_row", "_digest", "row", "id", "count",
             "found_id", "number", "digest", "place", "component_id", "kept", "a.b"]
    text = lambda n: " ".join(f"the {prose(n + k, 3)} of {prose(n + k + 99, 2)} and." for k in range(60))
    rows = [(k, text(1_000 * k), "a", *[f"{k} {n}" for n in names]) for k in range(4)]
    schema = "doc_id bigint, text string, source string, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    benchmark = spark.createDataFrame([(1, prose(900, 30))], "item_id bigint, text string")
    left = stage(docs, benchmark)
    assert left.columns[:len(docs.columns)] == docs.columns
    assert {tuple(r)[:len(docs.columns)] for r in left.collect()} == set(rows)
