"""Mix sources to temperature-scaled weights.

A source's weight is its share of all tokens to the power of an exponent between 1 (the
natural shares) and 0 (equal weights).  The exponent is found by bisection as the smallest
one that meets a target entropy and a limit on how often a source repeats.  The budget is
such that every document is used at least once.  Each source passes through its documents
in a new permuted order per epoch, and all sources are dealt evenly over the blocks, so
every block holds the target weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasbook.functions.frames import saved
from kasbook.llm.words import WORD
from kasbook.llm.texts import whole_row
from kasbook.sources.tables import table_path

HALVINGS_PER_PASS = 5


def token_count(text: Column) -> Column:
    """Words of a text, and one for its end; a null text is empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long") + 1


def temperature_exponent(shares: DataFrame, entropy: float | None = None,
                         repetition_limit: float | None = None, passes: int = 6) -> float:
    """Smallest exponent whose weights stay within the entropy and the repetition limit.

    ``shares`` has one row per source with its share ``p``.  A larger exponent flattens
    less, so the answer is bisected; one pass over the sources tells five halvings.
    Without a target the exponent is 0, and without sources 1.
    """
    ends = shares.agg(F.min("p").alias("least"), F.max("p").alias("most")).collect()[0]
    if ends["most"] is None:
        return 1.0
    spread = math.log(ends["most"] / ends["least"])

    def within(exponents: list[float]) -> list[bool]:
        sums = shares.agg(*[f(F.pow("p", F.lit(a))) for a in exponents
                            for f in (F.sum, lambda q: F.sum(q * F.log("p")))]).collect()[0]
        good = []
        for k, a in enumerate(exponents):
            h = math.log(sums[2 * k]) - a * sums[2 * k + 1] / sums[2 * k]
            good.append((entropy is None or h <= entropy + 1e-12) and (
                repetition_limit is None or (1 - a) * spread <= math.log(repetition_limit) + 1e-12))
        return good

    if within([0.0])[0]:
        return 0.0
    low, high, parts = 0.0, 1.0, 1 << HALVINGS_PER_PASS
    for _ in range(passes):
        inner = [low + (high - low) * k / parts for k in range(1, parts)]
        first = next((k for k, good in enumerate(within(inner)) if good), parts - 1)
        low, high = ([low] + inner)[first], (inner + [high])[first]
    return high


def source_plan(sizes: DataFrame, entropy: float | None = None, repetition_limit: float | None = 2.0) -> DataFrame:
    """Exponent, target weight and number of passes (``repeats``, 1 or more) per source."""
    total = sizes.agg(F.sum("n_tokens")).collect()[0][0]
    shares = saved(sizes.withColumn("p", F.col("n_tokens") / F.lit(total)), "source_shares")
    a = temperature_exponent(shares, entropy, repetition_limit)
    z, most = shares.agg(F.sum(F.pow("p", F.lit(a))), F.max("p")).collect()[0]
    return shares.select(
        "source", "n_docs", "n_tokens", F.lit(a).alias("exponent"), (F.pow("p", F.lit(a)) / F.lit(z)).alias("weight"),
        F.pow(F.lit(most) / F.col("p"), F.lit(1 - a)).alias("repeats"),
    )


def mix_sources(docs: DataFrame, entropy: float | None = None, repetition_limit: float | None = 2.0,
                blocks: int = 64, seed: int = 0) -> DataFrame:
    """The mixed order of documents: one row per use of a document.

    ``epoch`` counts the passes through the document's source and ``block`` is the block
    of the mixture in which this use lies.  The last pass of a source ends with the
    document that fills its budget.  A null source is a source of its own.  Rows with
    equal ids count each.  Columns other than doc_id, text and source are not read.
    """
    rows = docs.select("doc_id", "source", token_count(F.col("text")).alias("n_tokens"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    rows = saved(rows, "mixing_rows")
    sizes = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    plan = source_plan(sizes, entropy, repetition_limit).withColumnsRenamed(
        {"source": "plan_source", "n_tokens": "source_tokens"})
    uses = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("repeats") - 1e-9).cast("int") - 1)))
    # A pass is ordered by a hash.  Its range is cut into as many parts as give parts of
    # equal numbers and sizes, so a running sum never needs a whole source in one task.
    range_size = 1 << 40
    uses = uses.withColumn("place", F.pmod(F.xxhash64("key", "epoch"), F.lit(range_size))).withColumn(
        "part", F.floor(F.col("place") / range_size * F.ceil(F.sqrt("n_docs"))))
    keys = ["plan_source", "epoch"]
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = uses.groupBy(*keys, "part").agg(F.sum("n_tokens").alias("t")).select(
        *[F.col(k).alias(f"_{k}") for k in (*keys, "part")], F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("base"))
    inner = Window.partitionBy(*keys, "part").orderBy("place", "key").rowsBetween(Window.unboundedPreceding, -1)
    same = F.lit(True)
    for k in (*keys, "part"):
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    before = F.col("epoch") * F.col("source_tokens") + F.col("base") + F.col("ahead")
    share = F.col("before") / (F.col("source_tokens") * F.col("repeats"))
    return uses.withColumn("ahead", F.coalesce(F.sum("n_tokens").over(inner), F.lit(0))).join(parts, same).withColumn(
        "before", before).where(share < 1).select(
        "doc_id", "source", "n_tokens", "epoch", F.floor(share * blocks).cast("int").alias("block"),
        "weight", "exponent", "key")


def mixed_documents(docs: DataFrame, entropy: float | None = None, repetition_limit: float | None = 2.0,
                    seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as the mixture uses it, in the same columns.

    Every row is used at least once.  A null source is a source of its own, and a null or empty
    text has no tokens.  The uses of equal rows are spread over them.  Other columns may have any names.
    """
    uses = mix_sources(docs, entropy, repetition_limit, seed=seed).groupBy("key").agg(
        F.count(F.lit(1)).alias("uses"), F.count(F.when(F.col("epoch") == 0, 1)).alias("copies"))
    keyed = docs.select(whole_row(docs), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    times = F.sequence(F.lit(1), F.ceil(F.col("uses") / F.col("copies")))
    return keyed.join(uses, "key").select("row", F.explode(times)).select("row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed order of all documents, no source repeated more than twice."""
    return mix_sources(spark.read.parquet(table_path(folder, "documents"))).drop("key")
