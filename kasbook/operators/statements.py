"""Monthly books of each team, and its stock accounts against the stock in the warehouses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.functions.columns import conform, date_lit

MONEY = "decimal(38,2)"
MONTHLY_TEAM_STATEMENTS = "team_id bigint, month date, " + ", ".join(f"{name} {MONEY}" for name in (
    "revenue", "expenses", "profit", "assets", "liabilities", "equity", "other", "retained_profit", "difference"))
STOCK_VALUE_RECONCILIATION = (
    f"team_id bigint, account string, quantity bigint, stock_value {MONEY}, unpriced_skus bigint, "
    f"ledger_value {MONEY}, gap {MONEY}"
)

# Chart-of-accounts classes; every other class, and none at all, counts as "other".
CLASSES = {10: "assets", 20: "liabilities", 30: "equity", 40: "revenue", 50: "expenses"}


def monthly_team_statements(rows: DataFrame, as_of: date = settings.CLOSING_AS_OF) -> DataFrame:
    """Income statement and balance sheet of every team and month up to that of ``as_of``.

    ``rows`` are metric entries.  They are summed per team, month and class first, so the
    running totals go over one row per month and a team without entries in some months
    costs nothing until those months are filled in.
    """
    kind = F.coalesce(F.create_map(*[F.lit(x) for pair in CLASSES.items() for x in pair])[F.col("coa")], F.lit("other"))
    month = F.trunc("day", "month").alias("month")
    net = (F.col("debit") - F.col("credit")).cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    names = [*CLASSES.values(), "other"]
    monthly = rows.where(F.col("day") <= date_lit(as_of)).groupBy("team_id", month).agg(
        *[F.coalesce(F.sum(F.when(kind == name, net)), zero).alias(name) for name in names])

    months = Window.partitionBy("team_id").orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    closed = monthly.select(
        "team_id", "month", "revenue", "expenses", *[F.sum(name).over(so_far).alias(f"total_{name}") for name in names],
        F.coalesce(F.add_months(F.lead("month").over(months), -1), F.trunc(date_lit(as_of), "month")).alias("until"))
    # The totals of a month hold until the next one with entries; its own flows do not.
    each = closed.withColumn("entered", F.col("month")).withColumn(
        "month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    own = lambda name: F.when(F.col("month") == F.col("entered"), F.col(name)).otherwise(zero)
    return conform(each.select(
        "team_id", "month", (-own("revenue")).alias("revenue"), own("expenses").alias("expenses"),
        (-own("revenue") - own("expenses")).alias("profit"),
        F.col("total_assets").alias("assets"), (-F.col("total_liabilities")).alias("liabilities"),
        (-F.col("total_equity")).alias("equity"), F.col("total_other").alias("other"),
        (-F.col("total_revenue") - F.col("total_expenses")).alias("retained_profit"),
        sum((F.col(f"total_{name}") for name in names), zero).alias("difference")), MONTHLY_TEAM_STATEMENTS)


def stock_value_reconciliation(latest: DataFrame, team_accounts: DataFrame,
                               accounts: tuple[str, ...] = settings.STOCK_ACCOUNTS) -> DataFrame:
    """Per team and stock account, the value of the stock beside debit - credit in the ledger.

    ``latest`` is the current stock record of each SKU, whose quantities are named like the
    accounts.  A team known to one side only has zeros on the other.  A SKU without a price
    counts in ``quantity`` and ``unpriced_skus``, not in ``stock_value``.
    """
    none, no_money = F.lit(0).cast("bigint"), F.lit(0).cast(MONEY)
    measures = ["quantity", "stock_value", "unpriced_skus", "ledger_value"]
    row = lambda account, *values: F.struct(F.lit(account).alias("account"), *[v.alias(n) for v, n in zip(values, measures)])

    def in_stock(account: str):
        pieces = F.coalesce(F.col(account), F.lit(0)).cast("bigint")
        unpriced = (pieces != 0) & F.col("price").isNull()
        return row(account, pieces, F.coalesce(pieces * F.col("price"), F.lit(0)).cast(MONEY), unpriced.cast("bigint"), no_money)

    def in_ledger(account: str):
        value = F.when(F.col("account") == account, F.col("debit") - F.col("credit")).otherwise(F.lit(0))
        return row(account, none, no_money, none, value.cast(MONEY))

    four = lambda df, make: df.where(F.col("team_id").isNotNull()).select(
        F.col("team_id").cast("bigint").alias("team_id"), F.inline(F.array(*[make(a) for a in accounts])))
    both = four(latest, in_stock).unionByName(four(team_accounts.where(F.col("account").isin(*accounts)), in_ledger))
    sums = both.groupBy("team_id", "account").agg(*[F.sum(m).alias(m) for m in measures])
    return conform(sums.withColumn("gap", F.col("stock_value") - F.col("ledger_value")), STOCK_VALUE_RECONCILIATION)
