"""How the wording of sources differs from each other and from their language.

One pass folds whole documents into stripes: a term of a language with the number of its
documents and its occurrences by source.  Each task keeps its stripes in memory and spills them
when they have many cells.  Spilled stripes meet by term and are merged as they stream by.  A
merged stripe then gives its term's part of every divergence.

Shares are exact integers in billionths, with one occurrence added to every term.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasbook.functions.frames import saved
from kasbook.llm.texts import text_slices
from kasbook.sources.tables import table_path

LEAST_DOCUMENTS = 3  # terms in fewer documents of a language are left out
TOP_TERMS = 200
STRIPE_CELLS = 400_000  # pairs of term and source that a task holds before it spills
STRIPES = "lang string, term string, documents bigint, counts array<struct<source:string,count:bigint>>"
_STRIPE_ROWS = pa.schema([("lang", pa.string()), ("term", pa.string()), ("documents", pa.int64()),
                          ("counts", pa.list_(pa.struct([("source", pa.string()), ("count", pa.int64())])))])

# Letters A-Z become a-z, a-z and all bytes beyond ASCII stay, and all others part the terms.
_TERM_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _summed(keys: np.ndarray, *amounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their amounts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], *(np.add.reduceat(a[order], first) for a in amounts)


def _stripe_batch(langs: pa.Array, terms: pa.Array, documents: np.ndarray, cells: np.ndarray, counts: np.ndarray,
                  sources: pa.Array) -> pa.RecordBatch:
    """Stripes as rows; a cell is the number of its stripe, shifted by 32 bits, and that of its source."""
    begins = np.searchsorted(cells, np.arange(len(terms) + 1) << 32)
    pairs = pa.StructArray.from_arrays([sources.take(pa.array(cells & 0xFFFFFFFF)), pa.array(counts)], ["source", "count"])
    return pa.record_batch([langs, terms, pa.array(documents), pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pairs)],
                           schema=_STRIPE_ROWS)


def term_stripes(docs: DataFrame) -> DataFrame:
    """Documents and occurrences by source of every term of every language.

    The empty term stands for the documents themselves: every source of a language has a
    count in it, also without any term.  A null lang, source or text is empty.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spilled() -> pa.RecordBatch:
            # Terms are numbered over all languages, and each language knows its own.
            order = np.argsort(np.fromiter(chain.from_iterable(d.values() for d in terms.values()), np.int64))
            owner = np.repeat(np.arange(len(terms)), [len(d) for d in terms.values()])
            cells, counts, documents = held
            return _stripe_batch(
                pa.array(list(terms), pa.string()).take(pa.array(owner[order])),
                pa.array(list(chain.from_iterable(terms.values())), pa.binary()).cast(pa.string()).take(pa.array(order)),
                np.add.reduceat(documents, np.flatnonzero(np.diff(cells >> 32, prepend=-1))), cells, counts,
                pa.array(list(sources), pa.string()))

        held = None
        for batch in batches:
            for rows, texts in text_slices(batch, 2):
                if held is None:
                    number, held = count().__next__, [np.zeros(0, np.int64)] * 3
                    terms, sources = defaultdict(lambda number=number: defaultdict(number)), defaultdict(count().__next__)
                found = [text.translate(_TERM_LETTERS).split() + [b""] for text in texts]
                term = np.fromiter(chain.from_iterable(
                    map(terms[lang].__getitem__, words) for lang, words in zip(rows.column(0).to_pylist(), found)), np.int64)
                document = np.repeat(np.arange(len(found)), [len(words) for words in found])
                pairs, counts = _summed(term << 32 | document, np.ones(len(term), np.int64))
                source = np.fromiter(map(sources.__getitem__, rows.column(1).to_pylist()), np.int64, len(found))
                cells = pairs >> 32 << 32 | source[pairs & 0xFFFFFFFF]
                held = _summed(*map(np.concatenate, zip(held, (cells, counts, np.ones(len(cells), np.int64)))))
                if len(held[0]) >= STRIPE_CELLS:
                    yield spilled()
                    held = None
        if held is not None:
            yield spilled()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*last, batch.cast(_STRIPE_ROWS)]).combine_chunks().to_batches()[0]
            langs, terms, documents, lists = rows.columns
            other = pc.or_(pc.not_equal(langs[1:], langs[:-1]), pc.not_equal(terms[1:], terms[:-1]))
            first = np.append(True, other.to_numpy(zero_copy_only=False))
            begins = np.flatnonzero(first)
            source, counts = lists.flatten().flatten()
            source = source.dictionary_encode()
            stripe = np.repeat(np.cumsum(first) - 1, lists.value_lengths())
            cells, counts = _summed(stripe << 32 | source.indices.to_numpy(), counts.to_numpy())
            merged = _stripe_batch(langs.take(pa.array(begins)), terms.take(pa.array(begins)),
                                   np.add.reduceat(documents.to_numpy(), begins), cells, counts, source.dictionary)
            yield merged[:-1]
            last = [merged[-1:]]  # rows come sorted, so only this one may go on
        yield from last

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    spilled = docs.select(text("lang"), text("source"), text("text")).mapInArrow(fold, STRIPES)
    return spilled.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge, STRIPES)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (counts + 1) / totals), exact for totals up to 9 * 10**15."""
    rest, share = counts + 1, np.zeros(np.broadcast_shapes(counts.shape, totals.shape), np.int64)
    for _ in range(3):  # three decimal digits at a time
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return share + 1


def _term_divergences(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Divergence of each source from its language by term, and sums over terms between sources.

    Rows hold a stripe and its language's layout: the sources, their totals and the kept terms.
    """
    names = ["lang", "source", "part", "item", "value"]
    between: dict[str, tuple[list[str], np.ndarray]] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for lang in dict.fromkeys(langs):
            rows = batch.filter(pa.array([x == lang for x in langs]))
            layout, terms = rows.column(3)[0].as_py(), rows.column(1)
            sources = [cell["source"] for cell in layout]
            kept = rows.column(4)[0].as_py()
            totals = np.array([cell["total"] for cell in layout], np.int64)
            cells = rows.column(2)
            source, amount = cells.flatten().flatten()
            counts = np.zeros((len(rows), len(sources)), np.int64)
            counts[np.repeat(np.arange(len(rows)), cells.value_lengths()),
                   pa.compute.index_in(source, pa.array(sources, pa.string())).to_numpy()] = amount.to_numpy()
            own = shares(counts, totals + kept)
            whole = shares(counts.sum(axis=1, keepdims=True), np.array([totals.sum() + kept]))
            if lang not in between:
                between[lang] = sources, np.zeros((len(sources), len(sources)), np.int64)
            sums = between[lang][1]
            for k in range(len(sources)):
                gap = own[:, k:k + 1] - own
                sums[k] += (gap * gap // own).sum(axis=0)
                gap = own[:, k] - whole[:, 0]
                value = gap * gap // whole[:, 0]
                above = np.flatnonzero((counts[:, k] > 0) & (gap > 0))
                if len(above) > top:  # terms under the last place here cannot reach it overall
                    above = above[value[above] >= np.partition(value[above], -top)[-top]]
                text = lambda x: pa.array([x] * len(above), pa.string())
                yield pa.record_batch([text(lang), text(sources[k]), text("term"), terms.take(pa.array(above)),
                                       pa.array(value[above])], names)
    for lang, (sources, sums) in between.items():
        rows = [(lang, a, "pair", b, int(sums[i, j])) for i, a in enumerate(sources) for j, b in enumerate(sources) if i != j]
        if rows:
            yield pa.record_batch([pa.array(column) for column in zip(*rows)], names)


def source_divergences(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Divergences within each language: lang, source, part, item, value and rank.

    ``pair`` rows compare a source with each other source over all kept terms; ``term`` rows
    name the ``top`` terms that a source uses more than its language does.  Ties rank by item.  A
    language without kept terms has pairs of value 0, and one with a single source has no pairs.
    """
    stripes = saved(term_stripes(docs), "term_stripes")
    kept = stripes.where((F.col("term") != "") & (F.col("documents") >= least))
    cells = lambda rows, n: rows.select("lang", F.inline("counts")).select("lang", "source", n.alias("total"))
    groups = cells(stripes.where("term = ''"), F.lit(0).cast("bigint")).unionByName(cells(kept, F.col("count")))
    totals = groups.groupBy("lang", "source").agg(F.sum("total").alias("total"))
    layout = saved(totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("layout")).join(
        kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left"), "source_totals")

    parts = kept.join(layout, "lang").select("lang", "term", "counts", "layout", "kept").mapInArrow(
        lambda batches: _term_divergences(batches, top), "lang string, source string, part string, item string, value bigint")
    # Written once: pairs are added up over tasks, and terms only ranked.
    parts = saved(parts, "term_divergences")
    own = layout.select("lang", F.explode("layout.source").alias("source"), F.col("layout.source").alias("others"))
    nothing = own.select("lang", "source", F.lit("pair").alias("part"), F.explode("others").alias("item"),
                         F.lit(0).cast("bigint").alias("value")).where("item != source")
    pairs = parts.where("part = 'pair'").unionByName(nothing).groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = parts.where("part = 'term'").withColumn("rank", place).where(F.col("rank") <= top)
    return pairs.withColumn("rank", place).unionByName(terms)


def document_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Divergences between the sources of all documents, language by language."""
    return source_divergences(spark.read.parquet(table_path(folder, "documents")))
