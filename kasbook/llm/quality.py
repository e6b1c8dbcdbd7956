"""Quality rules for documents as one projection of built-in Spark functions.

A threshold table names a measure and the range in which a good text lies.  The table is
compiled into plain column expressions, so a scan of the documents yields all measures
and the verdict without a shuffle and without user functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook.llm.texts import whole_row
from kasbook.llm.words import WORD
from kasbook.sources.tables import table_path

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with by this from or be at an a "
    "der die das und in zu den mit von ist des sich ein eine nicht auf für im dem "
    "de la le les et des en un une du que est pour dans par sur au pas qui "
    "el los las y del se por con no su para al lo es"
).split()

# Measure, least value, greatest value; None leaves a side open.
THRESHOLDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("words", 50, None),
    ("repeated_word_ratio", None, 0.5),
    ("mean_word_length", 2, 15),
    ("symbol_ratio", None, 0.2),
    ("shout_ratio", None, 0.5),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.5),
    ("ellipsis_line_ratio", None, 0.5),
)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, where a lambda reads it repeatedly."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


_PLACE_BITS = 28  # a text of at most 2 GiB has fewer words than 2**28


def _covered_words(words: Column, window: int) -> Column:
    """How many words lie in windows of ``window`` words that a text holds twice or more.

    Windows are first compared by a short hash, packed with their place into one number,
    because plain numbers sort fast.  The few that meet are then compared by 64-bit hashes.
    """
    def key(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(window)])

    def meeting(s: Column, value) -> Column:
        at = lambda n: F.coalesce(value(F.get(s, n)), F.lit(0))
        return F.filter(s, lambda x, n: (value(x) == at(n - 1)) | (value(x) == at(n + 1)))

    def covered(p: Column) -> Column:
        gaps = F.transform(p, lambda i, n: F.least(F.lit(window), i - F.coalesce(F.get(p, n - 1), i - window)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    last = F.greatest(F.size(words) - (window - 1), F.lit(0))
    packed = F.transform(F.slice(words, 1, last), lambda _, i: F.shiftleft(key(i), _PLACE_BITS).bitwiseOR(i))
    close = _bind(F.sort_array(packed), lambda s: meeting(s, lambda x: F.shiftright(x, _PLACE_BITS)))
    places = F.transform(close, lambda x: x.bitwiseAND((1 << _PLACE_BITS) - 1).cast("int"))
    exact = F.transform(places, lambda i: F.struct(key(i).alias("h"), i.alias("i")))
    same = _bind(F.sort_array(exact), lambda s: meeting(s, lambda x: x["h"]))
    return _bind(F.sort_array(F.transform(same, lambda x: x["i"])), covered)


def measures(text: Column) -> dict[str, Column]:
    """Counts of a text from which the ratios of the threshold table derive."""
    text = F.coalesce(text, F.lit(""))
    full_lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != F.lit(""))
    bare = F.translate(text, BLANKS, "")
    stops = list(dict.fromkeys(STOP_WORDS))
    return {
        "words": _bind(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n"),
            _covered_words(w, 3).alias("repeated"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(stops))).alias("stops"),
        )),
        "lines": _bind(full_lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("copies"),
            F.size(F.filter(x, lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…"))).alias("open"),
        )),
        "word_chars": F.length(bare).cast("long"),
        "n_symbols": _count_of(text, SYMBOLS).cast("long"),
        "n_capitals": _count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long"),
    }


def _judged(docs: DataFrame, row: Column, thresholds) -> DataFrame:
    """``row`` with the counts of its text, ``base_failed`` and ``kept``."""
    names = measures(F.col("text"))
    counts = docs.select(row.alias("row"), *[c.alias(n) for n, c in names.items()])
    m = {name: F.col(name) for name in names}
    words, lines = m["words"]["n"], m["lines"]["n"]
    per = lambda part, whole: part / F.greatest(whole, F.lit(1))
    values = {
        "words": words,
        "repeated_word_ratio": per(m["words"]["repeated"], words),
        "mean_word_length": per(m["word_chars"], words),
        "symbol_ratio": per(m["n_symbols"], words),
        "shout_ratio": per(m["n_capitals"], m["word_chars"]),
        "stop_word_ratio": per(m["words"]["stops"], words),
        "duplicate_line_ratio": per(m["lines"]["copies"], lines),
        "ellipsis_line_ratio": per(m["lines"]["open"], lines),
    }
    good = F.lit(True)
    for name, least, most in thresholds:
        if least is not None:
            good = good & (values[name] >= F.lit(least))
        if most is not None:
            good = good & (values[name] <= F.lit(most))
    base_failed = (words < 50) | (100 * m["words"]["repeated"] > 50 * words)
    return counts.select(
        "row", words.alias("n_words"), "word_chars", "n_symbols", m["lines"]["copies"].alias("n_dup_lines"),
        m["words"]["repeated"].alias("n_repeat_words"), base_failed.alias("base_failed"),
        (good & ~base_failed).alias("kept"))


def quality_measures(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    ``base_failed`` marks texts under 50 words or with more than half of their words in
    repeated three-word windows.  ``kept`` holds where no rule of ``thresholds`` is broken.
    A null or empty text has no words and fails.  Other columns are not read.
    """
    judged = _judged(docs, F.col("doc_id"), thresholds)
    return judged.withColumnRenamed("row", "doc_id")


def good_documents(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    return _judged(docs, whole_row(docs), thresholds).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of all documents."""
    return quality_measures(spark.read.parquet(table_path(folder, "documents")))
