"""Ledger metric tables kept current batch after batch.

:class:`LedgerState` holds every ledger metric in one keyed store, split into folders by table
and by week of the metric's day (tables without days: by hash of their team or shop).  A batch of
journal entries costs what it touches:

1. its entries are added up to the rows of all metrics, the batch's *delta*;
2. only the folders that the delta touches are read, as they stood before this batch, so a
   retried batch computes the same rows and overwrites only its own;
3. touched rows are rewritten with the delta added.  Payable and receivable checks also read the
   answering rows of the same days.  A closing balance is restated from the first touched day of
   its shop account on: what was stored for a day plus all changes up to it.

No entry is too late: a late entry updates its own day's rows and, for closing balances, those
of every later day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.functions.columns import conform, date_lit, split_ddl
from kasbook.functions.frames import saved, with_keys
from kasbook.operators import ledger
from kasbook.operators.rollups import rolled_up, shop_members, team_members
from kasbook.sources.store import KeyedStore, read_marker, write_marker

SHOP_GRAIN_KEYS = ["day", "shop_id", "account"]

# Stored metric tables and their columns.
TABLES = {
    "daily_team_account": ledger.DAILY_TEAM_ACCOUNT,
    "daily_team_to_team_account": ledger.DAILY_TEAM_TO_TEAM_ACCOUNT,
    "team_account_table": ledger.TEAM_ACCOUNT,
    "daily_cash_flow": ledger.DAILY_TEAM_ACCOUNT,
    "daily_all_cash": ledger.DAILY_TEAM_TOTAL,
    "daily_all_stock": ledger.DAILY_TEAM_TOTAL,
    "payable_diff": ledger.LIABILITY_DIFF,
    "receivable_diff": ledger.LIABILITY_DIFF,
    "daily_shop": ledger.DAILY_SHOP,
    "shop_closing_balance": ledger.SHOP_CLOSING_BALANCE,
    "shop_last_balance_date": ledger.SHOP_LAST_BALANCE_DATE,
}

# One stored row of any metric; ``owner_id`` is its team or shop.
KEYS = ["metric", "bucket", "day", "owner_id", "account", "to_team_id"]
ROW = (
    "metric string, bucket int, day date, owner_id bigint, account string, to_team_id bigint, "
    "debit decimal(38,2), credit decimal(38,2), balance decimal(38,2), last_balance decimal(38,2), "
    "amount decimal(38,2), mismatch decimal(38,2), side tinyint, id bigint, entry_time timestamp, "
    "transaction_created timestamp, changed_in bigint"
)
DAYS_PER_BUCKET, OWNER_BUCKETS = 7, 16


def _week(day: Column) -> Column:
    return F.floor(F.unix_date(day) / DAYS_PER_BUCKET).cast("int")


def bucket() -> Column:
    """The folder number of a row: the week of its day, or a negative one by its owner."""
    by_owner = (-1 - F.pmod(F.xxhash64("owner_id"), F.lit(OWNER_BUCKETS))).cast("int")
    return F.when(F.col("day").isNotNull(), _week(F.col("day"))).otherwise(by_owner)


def metric_delta(enriched: DataFrame) -> DataFrame:
    """What a batch of enriched entries (with ``shop_id``) adds to the rows of every metric."""
    known = ledger.measure_columns(enriched.where(F.col("account_key").isNotNull()))
    shops = ledger.aggregate_ledger(ledger.shop_rows(enriched), SHOP_GRAIN_KEYS, with_entry_time=True)
    rows = rolled_up(ledger.ledger_grain(known), "team_id", team_members()).unionByName(
        rolled_up(shops, "shop_id", shop_members()))
    return _summed(rows.withColumn("bucket", bucket()))


def _summed(rows: DataFrame, *more: Column) -> DataFrame:
    return rows.groupBy(*KEYS).agg(
        F.sum("debit").alias("debit"), F.sum("credit").alias("credit"), F.max_by("side", "id").alias("side"),
        F.max("id").alias("id"), F.max_by("entry_time", "id").alias("entry_time"),
        F.max("transaction_created").alias("transaction_created"), *more)


class LedgerState:
    """The stored ledger metric tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, transactions: DataFrame, accounts: DataFrame,
                 transaction_shops: DataFrame, cutoff=settings.LEDGER_CUTOFF,
                 as_of: date = settings.CLOSING_AS_OF, compact_every: int = 20):
        self.spark = spark
        self.compact_every = compact_every
        self.root = root.rstrip("/")
        self.transactions = transactions
        self.accounts = accounts
        self.transaction_shops = transaction_shops
        self.cutoff = cutoff
        self.as_of = as_of
        self.metrics = KeyedStore(spark, f"{self.root}/metrics", KEYS, parts=("metric", "bucket"), schema=ROW)
        self._applied = f"{self.root}/_applied"
        self._calendar = f"{self.root}/_closing_as_of"

    def table(self, name: str) -> DataFrame:
        """The current rows of a stored metric table, in the metric's columns."""
        if not self.metrics.exists():
            return self.spark.createDataFrame([], TABLES[name])
        rows = self.metrics.current(F.col("metric") == F.lit(name))
        if name == "shop_closing_balance":
            rows = rows.where(F.col("day") <= date_lit(self.as_of))
        named = rows.withColumns({"team_id": F.col("owner_id"), "shop_id": F.col("owner_id"),
                                  "last_updated": F.unix_millis("entry_time")})
        return conform(named, TABLES[name])

    def last_applied(self) -> int:
        """The last batch whose every table was written (0 before the first)."""
        marker = read_marker(self.spark, self._applied)
        return int(marker["batch"]) if marker else 0

    def changed_since(self, batch_id: int, names: tuple[str, ...]) -> DataFrame:
        """Rows of the named tables whose debit, credit or balance changed after ``batch_id``.

        Only the batches written since are read, unless a compaction has joined them.
        """
        later = None if self.metrics.base() > 2 * batch_id + 1 else 2 * batch_id + 1
        rows = self.metrics.latest(self.metrics.stored(after=later, where=F.col("metric").isin(*names)))
        return rows.where(F.col("changed_in") > F.lit(batch_id))

    # -- applying a batch ------------------------------------------------------------

    def apply_entries(self, raw_entries: DataFrame, batch_id: int) -> None:
        """Fold one batch of raw journal entries into every stored metric table."""
        enriched = ledger.attach_shop(
            ledger.enrich_journal_entries(raw_entries, self.transactions, self.accounts, self.cutoff),
            self.transaction_shops,
        )
        self.apply_enriched(enriched, batch_id)

    def apply_enriched(self, enriched: DataFrame, batch_id: int) -> None:
        """Fold one batch of enriched entries (with ``shop_id``) into the stored tables.

        A batch already applied is skipped, so retrying it changes nothing.  In the store, batch
        n has two numbers: 2n extends the closing balances to a later day, 2n + 1 adds the entries.
        """
        if batch_id <= self.last_applied():
            return
        until = self._extend_calendar(batch_id)
        delta = saved(metric_delta(enriched), "ledger_delta")
        # At most one row for each table and week or owner bucket.
        touched = delta.groupBy("metric").agg(F.collect_set("bucket").alias("buckets")).collect()
        if touched:
            merged = saved(self._merged(delta, {r["metric"]: r["buckets"] for r in touched}, batch_id), "ledger_rows")
            first_week = min((b for r in touched if r["metric"] == "daily_shop" for b in r["buckets"]), default=None)
            rows = self._whole(merged.where("fresh").drop("fresh", "old")).unionByName(self._whole(self._liabilities(merged)))
            if first_week is not None:
                rows = rows.unionByName(self._whole(self._closings(merged, first_week, until, batch_id)))
            self.metrics.upsert(rows, 2 * batch_id + 1)
        write_marker(self.spark, self._calendar, {"as_of": until.isoformat()})
        write_marker(self.spark, self._applied, {"batch": int(batch_id)})
        if self.compact_every and batch_id % self.compact_every == 0 and self.metrics.exists():
            self.metrics.compact(2 * batch_id + 1)

    @staticmethod
    def _whole(rows: DataFrame) -> DataFrame:
        """Rows in the columns of the store, those that they lack as NULL."""
        lacking = {name: F.lit(None) for name, _ in split_ddl(ROW) if name not in rows.columns}
        return conform(rows.withColumns({**lacking, "bucket": bucket()}), ROW)

    def stored_rows(self, wanted: dict[str, list[int]], batch_id: int) -> DataFrame:
        """Rows before ``batch_id`` in the wanted buckets of each table; other folders are not read."""
        if not self.metrics.exists():
            return self.spark.createDataFrame([], ROW)
        chosen = F.lit(False)
        for metric, buckets in wanted.items():
            chosen = chosen | ((F.col("metric") == F.lit(metric)) & F.col("bucket").isin(*buckets))
        return self.metrics.current_before(2 * batch_id + 1, chosen)

    def _merged(self, delta: DataFrame, touched: dict[str, list[int]], batch_id: int) -> DataFrame:
        """Rows that the delta touches (``fresh``) with it added, and all payables and receivables
        of their weeks."""
        old = F.struct("debit", "credit", "balance", "changed_in").alias("old")
        measures = ["debit", "credit", "side", "id", "entry_time", "transaction_created"]
        before = self.stored_rows(touched, batch_id).select(*KEYS, *measures, old, F.lit(False).alias("fresh"))
        added = delta.select(*KEYS, *measures, F.lit(None).cast(before.schema["old"].dataType).alias("old"),
                             F.lit(True).alias("fresh"))
        rows = _summed(before.unionByName(added), F.max("old").alias("old"), F.max("fresh").alias("fresh"))
        answering = (F.col("metric") == F.lit("daily_team_to_team_account")) & F.col("account").isin(
            settings.PAYABLE_ACCOUNT, settings.RECEIVABLE_ACCOUNT)
        rows = rows.where(F.col("fresh") | answering).withColumn("balance", ledger.signed_balance().cast("decimal(38,2)"))
        same = F.lit(True)
        for name in ("debit", "credit", "balance"):
            same = same & F.col(name).eqNullSafe(F.col(f"old.{name}"))
        return rows.withColumn("changed_in", F.when(F.col("old").isNotNull() & same, F.col("old.changed_in")).otherwise(
            F.lit(batch_id).cast("bigint")))

    def _liabilities(self, merged: DataFrame) -> DataFrame:
        """Payable and receivable checks of each pair of teams and day with a touched row."""
        rows = merged.where((F.col("metric") == F.lit("daily_team_to_team_account")) & F.col("account").isin(
            settings.PAYABLE_ACCOUNT, settings.RECEIVABLE_ACCOUNT)).select(
            "day", F.col("owner_id").alias("team_id"), "account", "to_team_id", "balance", "fresh",
            F.least("owner_id", "to_team_id").alias("low"), F.greatest("owner_id", "to_team_id").alias("high"))
        pair = ["day", "low", "high"]
        pairs = with_keys(rows, rows.where("fresh").select(*pair).distinct(), pair)
        checks = [build(pairs).withColumn("metric", F.lit(name)) for name, build in (
            ("payable_diff", ledger.payable_diff), ("receivable_diff", ledger.receivable_diff))]
        return checks[0].unionByName(checks[1]).withColumnRenamed("team_id", "owner_id")

    def _closings(self, merged: DataFrame, first_week: int, until: date, batch_id: int) -> DataFrame:
        """Closing balances of touched shop accounts from their first touched day to ``until``."""
        account = ["owner_id", "account"]
        change = (F.col("balance") - F.coalesce("old.balance", F.lit(0))).alias("change")
        flows = merged.where((F.col("metric") == F.lit("daily_shop")) & F.col("fresh") & (F.col("day") <= date_lit(until)))
        flows = flows.select(*account, "day", F.struct("debit", "credit", "balance").alias("new"), change)
        days = flows.groupBy(*account).agg(F.min("day").alias("first")).select(
            *account, F.explode(F.sequence("first", date_lit(until))).alias("day"))
        if self.metrics.exists():
            stored = self.metrics.current_before(2 * batch_id + 1, (F.col("metric") == F.lit("shop_closing_balance"))
                                                 & (F.col("bucket") >= F.lit(first_week)))
        else:
            stored = self.spark.createDataFrame([], ROW)
        kept = stored.select(*account, "day", F.struct("debit", "credit", "balance").alias("kept"), "last_balance")
        so_far = F.sum("change").over(Window.partitionBy(*account).orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
        zero = F.lit(0).cast("decimal(38,2)")
        flow = [F.coalesce(f"new.{c}", f"kept.{c}", zero).alias(c) for c in ("debit", "credit", "balance")]
        return days.join(kept, [*account, "day"], "left").join(flows, [*account, "day"], "left").select(
            F.lit("shop_closing_balance").alias("metric"), *account, "day", *flow,
            (F.coalesce("last_balance", zero) + F.coalesce(so_far, zero)).alias("last_balance"))

    def _extend_calendar(self, batch_id: int) -> date:
        """Carry every closing balance on to a later as-of day; return the day they reach."""
        marker = read_marker(self.spark, self._calendar)
        reached = date.fromisoformat(marker["as_of"]) if marker else self.as_of
        if self.as_of <= reached or not self.metrics.exists():
            return max(self.as_of, reached)
        day = F.col("day")
        carried = (F.col("metric") == F.lit("shop_closing_balance")) & (day == date_lit(reached))
        posted = (F.col("metric") == F.lit("daily_shop")) & (day > date_lit(reached)) & (day <= date_lit(self.as_of))
        weeks = F.col("bucket") >= _week(date_lit(reached))
        rows = self.metrics.current_before(2 * batch_id, weeks & (carried | posted)).withColumns({
            "balance": F.coalesce("last_balance", "balance"), "shop_id": F.col("owner_id")})
        later = ledger.shop_closing_balance(conform(rows, ledger.DAILY_SHOP), self.as_of).where(day > date_lit(reached))
        named = later.withColumnRenamed("shop_id", "owner_id").withColumn("metric", F.lit("shop_closing_balance"))
        self.metrics.upsert(self._whole(named), 2 * batch_id)
        return self.as_of
