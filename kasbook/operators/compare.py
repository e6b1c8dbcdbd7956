"""Row-by-row comparison of a rebuilt table with the table it should equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(rebuilt: DataFrame, expected: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """The rows of ``rebuilt`` with ``result`` and ``differing``, one per key of either table.

    ``result`` is 'same', 'different', 'missing' (only in ``expected``) or 'extra' (only
    in ``rebuilt``).  ``differing`` names the columns whose values differ, in alphabetical
    order; NULL equals only NULL.  Keys are unique on both sides.
    """
    names = sorted(c for c in columns if c != key)
    theirs = expected.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_expected_{c}") for c in names])
    both = rebuilt.join(theirs, F.col(key) == F.col("_key"), "full")
    extra, missing = F.col("_key").isNull(), F.col(key).isNull()
    unequal = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_expected_{c}")), F.lit(c)) for c in names]))
    differing = F.when(extra | missing, F.array().cast("array<string>")).otherwise(unequal)
    result = F.when(missing, "missing").when(extra, "extra").when(F.size(differing) > 0, "different").otherwise("same")
    return both.select(
        F.coalesce(key, "_key").alias(key), *[c for c in rebuilt.columns if c != key],
        result.alias("result"), differing.alias("differing"))
