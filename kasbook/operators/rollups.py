"""Which ledger metrics a row of the finest grain counts in, and how metrics change poll by poll.

Every additive metric is a sum of grain rows under some of their keys.  One pass over the grain
therefore gives all metrics together, as rows with the columns metric, day, owner_id (team or
shop), account and to_team_id; a metric without one of these has NULL there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.functions.keys import metric_key
from kasbook.operators import ledger

# Exported metric tables and the names that their rows bear in the statistics.
EXPORTED = {
    "daily_team_account": settings.DAY_TEAM_ACCOUNT_PREFIX,
    "daily_team_to_team_account": settings.DAY_TEAM_ACCOUNT_TOTEAM_PREFIX,
    "team_account_table": settings.TEAM_ACCOUNT_PREFIX,
}


def member(metric: str, when: Column | None = None, day: str | None = "day", account: Column | str | None = "account",
           to_team: bool = False, plain: bool = False) -> Column:
    """The keys under which a grain row counts in ``metric``; NULL where it does not.

    The balance of a ``plain`` metric is debit - credit whatever the account's normal side.
    """
    none = F.lit(None)
    keys = F.struct(
        F.lit(metric).alias("metric"), (F.col(day) if day else none.cast("date")).alias("day"),
        (none.cast("string") if account is None else F.col(account) if isinstance(account, str) else account).alias("account"),
        (F.col("to_team_id") if to_team else none.cast("bigint")).alias("to_team_id"),
        (F.lit(1).cast("tinyint") if plain else F.col("side")).alias("side"))
    return keys if when is None else F.when(when, keys)


def team_members() -> list[Column]:
    cash, stock = (F.col("account").isin(*names) for names in (settings.CASH_ACCOUNTS, settings.STOCK_ACCOUNTS))
    return [
        member("daily_team_account"),
        member("daily_team_to_team_account", to_team=True),
        member("team_account_table", day=None),
        member("team_account_table", day=None, account=F.col("coa").cast("string"), plain=True),
        member("daily_cash_flow", cash),
        member("daily_all_cash", cash, account=None, plain=True),
        member("daily_all_stock", stock, account=None, plain=True),
    ]


def shop_members() -> list[Column]:
    return [member("daily_shop"), member("shop_last_balance_date", day=None)]


def rolled_up(grain: DataFrame, owner: str, members: list[Column], keep: tuple[str, ...] = ()) -> DataFrame:
    """Grain rows repeated under the keys of each metric that counts them; ``owner`` is its team or shop."""
    measures = ["debit", "credit", "id", "entry_time", "transaction_created"]
    if "entry_time" not in grain.columns:
        grain = grain.withColumn("entry_time", F.lit(None).cast("timestamp"))
    if "to_team_id" not in grain.columns:
        grain = grain.withColumn("to_team_id", F.lit(None).cast("bigint"))
    each = F.explode(F.filter(F.array(*members), lambda m: m.isNotNull())).alias("m")
    return grain.select(F.col(owner).alias("owner_id"), *measures, *keep, each).select("m.*", "owner_id", *measures, *keep)


def exported_name_and_key() -> list[Column]:
    """The exported ``metric`` name and ``metric_key`` of rows from :func:`rolled_up`."""
    name = F.create_map(*[F.lit(x) for pair in EXPORTED.items() for x in pair])[F.col("metric")]
    return [name.alias("metric"), metric_key(name, "day", "owner_id", "account", "to_team_id").alias("metric_key")]


def sums_by_poll(entries: DataFrame, metrics: tuple[str, ...] = tuple(EXPORTED)) -> DataFrame:
    """What each poll adds to each row of the chosen team metrics.

    ``entries`` come from :func:`~kasbook.operators.ledger.metric_entries` with their ``batch_no``.
    """
    grain = ledger.aggregate_ledger(entries, [*ledger.GRAIN_KEYS, "batch_no"])
    rows = rolled_up(grain, "team_id", team_members(), keep=("batch_no",)).where(F.col("metric").isin(*metrics))
    return rows.groupBy("metric", "day", "owner_id", "account", "to_team_id", "batch_no").agg(
        F.sum("debit").alias("debit"), F.sum("credit").alias("credit"), F.max_by("side", "id").alias("side"),
        F.max("id").alias("id"))


def changes_by_poll(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Metric rows as they stand after each poll that changed their debit, credit or balance.

    A poll that only adds zeros gives no row, except a key's first.  The running windows go over
    the polls of one key, not over its entries.
    """
    polls = Window.partitionBy(*keys).orderBy("batch_no")
    so_far = polls.rowsBetween(Window.unboundedPreceding, 0)
    last = F.max(F.struct("id", "side")).over(so_far)
    totals = sums.select(*keys, "batch_no", F.sum("debit").over(so_far).cast("decimal(38,2)").alias("debit"),
                         F.sum("credit").over(so_far).cast("decimal(38,2)").alias("credit"),
                         last["id"].alias("id"), last["side"].alias("side"))
    values = totals.withColumn("balance", ledger.signed_balance().cast("decimal(38,2)")).withColumn(
        "now", F.struct("debit", "credit", "balance"))
    return values.withColumn("before", F.lag("now").over(polls)).where(
        ~F.col("now").eqNullSafe(F.col("before"))).drop("now", "before")
