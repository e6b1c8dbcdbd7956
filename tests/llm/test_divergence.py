"""Divergences between sources, compared with whole counts in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from kasbook.llm import divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, counts string, total string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_divergences(rows, least, top):
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = Counter(TERM.findall((text or "").translate(LOWER)))
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(terms.keys())
    result = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: share(counts[lang, s]) for s in sources}
        for a in sources:
            pairs = sorted((-sum((own[a][t] - own[b][t]) ** 2 // own[b][t] for t in kept), b.encode()) for b in sources - {a})
            terms = sorted((-((own[a][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept
                           if counts[lang, a][t] and own[a][t] > whole[t])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                result |= {(lang, a, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(ranked)}
    return result


def test_divergences_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "STRIPE_CELLS", 50)  # many spills
    r = random.Random(4)
    words = ["Été", "été", "a", "B", "b9c", "x-y", "Ω", "the", "THE", *(chr(97 + k) * 2 for k in range(20))]
    rows = [(" ".join(r.choices(words, k=r.randint(0, 30))), r.choice(["en", "fr", None, ""]), r.choice(["web", "Web", "é", None]))
            for _ in range(120)]
    rows += [(None, "en", "silent"), ("1 2 3", "none", "a"), ("rare", "none", "b"), (None, "alone", None)] + rows[:5]
    docs = spark.createDataFrame([(k, *row, "t", "c", "n") for k, row in enumerate(rows)], SCHEMA).repartition(5)
    for top in (5, 200):
        found = [tuple(row) for row in divergence.source_divergences(docs, top=top).collect()]
        assert len(found) == len(set(found))
        assert set(found) == plain_divergences(rows, 3, top)


def test_terms_go_on_in_the_next_batch(spark):
    rows = [("a b b c", "en", source) for source in ("web", "news", "web", "book")] * 5 + [("b c d", "fr", "web")] * 4
    docs = spark.createDataFrame([(k, *row, "t", "c", "n") for k, row in enumerate(rows)], SCHEMA).repartition(8)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = [tuple(row) for row in divergence.source_divergences(docs).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found)) and set(found) == plain_divergences(rows, 3, 200)


def test_shares_are_exact_for_large_counts():
    r = random.Random(6)
    totals = [r.randint(1, 9 * 10**15) for _ in range(500)]
    counts = [r.randrange(t) for t in totals]
    assert divergence.shares(np.array(counts), np.array(totals)).tolist() == [
        1 + 10**9 * (c + 1) // t for c, t in zip(counts, totals)]


def test_no_documents(spark):
    assert divergence.source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0
