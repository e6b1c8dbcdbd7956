"""Runs of repeating words, compared with a search over every period and place."""

import hashlib
import random

import numpy as np

from kasbook.llm import periodicity

SCHEMA = "doc_id bigint, text string, runs string, collapsed string, start string, best string"


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            to = at
            while to + period < len(words) and words[to] == words[to + period]:
                to += 1
            if to + period - at >= max(24, 3 * period):
                found.setdefault((at, to + period - at), period)
            at = to + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up_text(r):
    words = [str(r.randrange(r.choice([1, 2, 3, 50]))) for _ in range(r.randint(0, 150))]
    for _ in range(r.randint(0, 3)):
        unit = [str(r.randrange(9)) for _ in range(r.randint(1, 40))]
        middle = len(words) // 2
        words[middle:middle] = (unit * 6)[:r.randint(len(unit), 6 * len(unit))]
    return words


def test_cover_reaches_every_difference():
    cover = periodicity.COVER.tolist()
    assert {(a - b) % periodicity.COVER_STEP for a in cover for b in cover} == set(range(periodicity.COVER_STEP))


def test_common_extensions_equal_plain_comparison():
    r = random.Random(2)
    words = np.array(([1, 2, 3, 1, 2] * 90 + [r.randint(1, 2) for _ in range(300)]) * 2 + [9])
    extend = periodicity.CommonExtensions(words)
    pairs = [(a, b) for a, b in ((r.randrange(len(words)), r.randrange(len(words))) for _ in range(3_000)) if a != b]
    for (a, b), n in zip(pairs, extend(*np.array(pairs).T)):
        k = 0
        while max(a, b) + k < len(words) and words[a + k] == words[b + k]:
            k += 1
        assert k == n


def test_runs_equal_plain_search(spark):
    r = random.Random(1)
    texts = [made_up_text(r) for _ in range(80)] + [["same"] * 500, ["é", "É"] * 40]
    rows = [(k, " \t".join(words), "r", "c", "s", "b") for k, words in enumerate(texts)]
    rows += [(200, None, None, None, None, None), (201, " \n ", None, None, None, None), rows[-1], (None, rows[-1][1], *"rcsb")]
    words = {k: (text or "").split() for k, text, *_ in rows}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    result = periodicity.run_summary(docs).collect()
    assert len(result) == len(rows)
    for row in result:
        text = words[row["doc_id"]]
        runs = plain_runs(text)
        dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
        lines = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        kept = " ".join(w for i, w in enumerate(text) if i not in dropped)
        assert row["n_runs"] == len(runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        best = max(runs, key=lambda run: (run[2] / run[1], -run[0], -run[1]), default=None)
        assert (row["start"], row["period"], row["length"]) == (best or (None,) * 3)
        assert row["exponent_milli"] == (1000 * best[2] // best[1] if best else None)


def test_no_documents(spark):
    assert periodicity.run_summary(spark.createDataFrame([], SCHEMA)).count() == 0
