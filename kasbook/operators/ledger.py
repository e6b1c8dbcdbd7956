"""Ledger metrics over double-entry journal entries.

An entry is one leg of a transaction.  It is in the books of its own ``team_id``;
its account belongs to a team too, the counterparty ``to_team_id``.  Its day is the
UTC date of ``entry_time``.

Every metric is one aggregation of debit, credit, the greatest entry id and the
balance type of that entry.  The same aggregation rolls a finer metric up to a
coarser one, so a job that keeps many metrics can aggregate the entries once at the
finest grain (:func:`ledger_grain`) and derive the rest from that small table.

Signed balance: debit - credit when the group's sign type is exactly ``debit``,
credit - debit when exactly ``credit``, otherwise 0.  The sign type is the balance
type of the group's entry with the greatest id.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.functions.columns import conform, date_lit, ts_lit, utc_day
from kasbook.functions.frames import drop_copies
from kasbook.functions.keys import metric_id, metric_key
from kasbook.schemas import ENRICHED_ENTRY, SHOP_ENTRY

DAILY_TEAM_ACCOUNT = (
    "day date, team_id bigint, account string, debit decimal(28,2), credit decimal(28,2), "
    "balance decimal(28,2)"
)
DAILY_TEAM_TO_TEAM_ACCOUNT = (
    "day date, team_id bigint, account string, to_team_id bigint, debit decimal(28,2), "
    "credit decimal(28,2), balance decimal(28,2)"
)
TEAM_ACCOUNT = "team_id bigint, account string, debit decimal(28,2), credit decimal(28,2), balance decimal(28,2)"
DAILY_TEAM_TOTAL = "day date, team_id bigint, debit decimal(28,2), credit decimal(28,2), balance decimal(28,2)"
LIABILITY_DIFF = "day date, team_id bigint, to_team_id bigint, amount decimal(38,2), mismatch decimal(38,2)"
DAILY_SHOP = (
    "day date, shop_id bigint, account string, debit decimal(28,2), credit decimal(28,2), "
    "balance decimal(28,2)"
)
SHOP_CLOSING_BALANCE = DAILY_SHOP + ", last_balance decimal(38,2)"
SHOP_LAST_BALANCE_DATE = "shop_id bigint, account string, last_updated bigint"
WITH_METRIC_ID = DAILY_SHOP + ", metric_key string, metric_id bigint"
CHANGED_METRICS = (
    "metric string, metric_key string, debit decimal(28,2), credit decimal(28,2), "
    "balance decimal(28,2), updated_at timestamp"
)
DAILY_TRIAL_BALANCE = (
    "day date, entry_count bigint, total_debit decimal(28,2), total_credit decimal(28,2), "
    "difference decimal(28,2)"
)
UNBALANCED_TRANSACTIONS = (
    "transaction_id bigint, entry_count bigint, total_debit decimal(28,2), "
    "total_credit decimal(28,2), difference decimal(28,2)"
)
JOURNAL_ENTRY_QUARANTINE = "id bigint, transaction_id bigint, account_id bigint, reasons array<string>"

# Columns of the finest ledger grain; every team metric rolls up from it.
GRAIN_KEYS = ("day", "team_id", "account", "to_team_id", "coa")



def _zero_entry_amount() -> Column:
    return F.lit(0).cast("decimal(18,2)")


# --- entries -------------------------------------------------------------------------

def distinct_entries(entries: DataFrame) -> DataFrame:
    """Journal entries with copied rows (equal ids) kept once."""
    return drop_copies(entries)


def _keep_ddl(df: DataFrame, keep: tuple[str, ...]) -> str:
    return "".join(f", {c} {df.schema[c].dataType.simpleString()}" for c in keep)


def _entries_of_recent_transactions(entries: DataFrame, transactions: DataFrame,
                                    accounts: DataFrame, cutoff: datetime, how: str,
                                    keep: tuple[str, ...] = ()) -> DataFrame:
    recent = transactions.where(F.col("created") > ts_lit(cutoff)).select(
        F.col("id").alias("transaction_id"), F.col("created").alias("transaction_created")
    ).dropDuplicates(["transaction_id"])
    account_attrs = accounts.select(
        F.col("id").alias("account_id"), "account_key", F.col("team_id").alias("to_team_id"),
        "coa", "balance_type",
    ).dropDuplicates(["account_id"])
    joined = distinct_entries(entries).join(recent, "transaction_id").join(account_attrs, "account_id", how)
    return conform(joined.withColumn("day", utc_day("entry_time")), ENRICHED_ENTRY + _keep_ddl(entries, keep))


def enrich_journal_entries(entries: DataFrame, transactions: DataFrame, accounts: DataFrame,
                           cutoff: datetime = settings.LEDGER_CUTOFF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Entries of transactions created after ``cutoff`` with their account attached.

    Entries of absent or earlier transactions are dropped; an absent account leaves the
    four account columns NULL and the entry is kept.  Columns named in ``keep`` are
    carried through after the enriched columns.
    """
    return _entries_of_recent_transactions(entries, transactions, accounts, cutoff, "left", keep)


def attach_shop(enriched: DataFrame, transaction_shops: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched entries with the greatest shop of their transaction (NULL if none)."""
    shops = transaction_shops.groupBy("transaction_id").agg(F.max("shop_id").alias("shop_id"))
    return conform(enriched.join(shops, "transaction_id", "left"), SHOP_ENTRY + _keep_ddl(enriched, keep))


def metric_entries(entries: DataFrame, transactions: DataFrame, accounts: DataFrame,
                   cutoff: datetime = settings.LEDGER_CUTOFF, keep: tuple[str, ...] = (),
                   clean_only: bool = False) -> DataFrame:
    """The entries every team metric reads: recent transactions, known accounts.

    ``account`` is the account key; NULL debit or credit counts as 0.  With
    ``clean_only`` entries that fail validation (see :func:`entry_reasons`) are left out.
    """
    if clean_only:
        entries = clean_entries(entries, transactions, accounts)
    joined = _entries_of_recent_transactions(entries, transactions, accounts, cutoff, "inner", keep)
    return measure_columns(joined, keep)


def normal_side(balance_type: Column | str = "balance_type") -> Column:
    """1 for a debit-normal account, -1 for a credit-normal one, 0 for any other type.

    A small integer keeps every ledger aggregate on fixed-width buffers, so Spark
    hash-aggregates (a text value in ``max_by`` would force a sort-based aggregate).
    """
    bt = F.col(balance_type) if isinstance(balance_type, str) else balance_type
    return (F.when(bt == F.lit(settings.DEBIT_SIDE), F.lit(1))
            .when(bt == F.lit(settings.CREDIT_SIDE), F.lit(-1))
            .otherwise(F.lit(0)).cast("tinyint"))


def measure_columns(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched entries in the column shape that :func:`aggregate_ledger` reads.

    ``side`` is the entry's normal side (see :func:`normal_side`).
    """
    return enriched.select(
        "id", "transaction_id", "team_id", "account_id", "entry_time", "day",
        F.col("account_key").alias("account"), "to_team_id", "coa", normal_side().alias("side"),
        F.coalesce("debit", _zero_entry_amount()).alias("debit"),
        F.coalesce("credit", _zero_entry_amount()).alias("credit"),
        "transaction_created",
        F.lit(1).cast("bigint").alias("entry_count"),
        *(["shop_id"] if "shop_id" in enriched.columns else []),
        *keep,
    )


# --- aggregation ---------------------------------------------------------------------

def aggregate_ledger(rows: DataFrame, keys: list[str] | tuple[str, ...],
                     with_entry_time: bool = False) -> DataFrame:
    """Sum debit and credit by ``keys``, keeping the greatest id and its normal side.

    ``rows`` are entries from :func:`measure_columns` or rows of an earlier
    aggregation; both carry the same columns, so metrics roll up from finer ones.
    With ``with_entry_time`` the entry time of the greatest id is kept too.
    """
    extra = [F.max_by("entry_time", "id").alias("entry_time")] if with_entry_time else []
    return rows.groupBy(*keys).agg(
        F.sum("debit").alias("debit"),
        F.sum("credit").alias("credit"),
        F.max_by("side", "id").alias("side"),
        F.max("id").alias("id"),
        F.sum("entry_count").alias("entry_count"),
        F.max("transaction_created").alias("transaction_created"),
        *extra,
    )


def ledger_grain(rows: DataFrame) -> DataFrame:
    """The finest team grain: day, team, account key, counterparty team and class."""
    return aggregate_ledger(rows, GRAIN_KEYS)


def signed_balance(debit: Column | str = "debit", credit: Column | str = "credit",
                   side: Column | str = "side") -> Column:
    """debit - credit for debit-normal groups, credit - debit for credit-normal, else 0."""
    d = F.col(debit) if isinstance(debit, str) else debit
    c = F.col(credit) if isinstance(credit, str) else credit
    s = F.col(side) if isinstance(side, str) else side
    return F.when(s == F.lit(1), d - c).when(s == F.lit(-1), c - d).otherwise(F.lit(0))


def _signed_metric(rows: DataFrame, keys: list[str], ddl: str) -> DataFrame:
    agg = aggregate_ledger(rows, keys)
    return conform(agg.withColumn("balance", signed_balance()), ddl)


def daily_team_account(rows: DataFrame) -> DataFrame:
    """Debit, credit and signed balance per day, team and account key."""
    return _signed_metric(rows, ["day", "team_id", "account"], DAILY_TEAM_ACCOUNT)


def daily_team_to_team_account(rows: DataFrame) -> DataFrame:
    """Daily team account metric split by the counterparty team owning the account."""
    return _signed_metric(rows, ["day", "team_id", "account", "to_team_id"], DAILY_TEAM_TO_TEAM_ACCOUNT)


def team_account(rows: DataFrame) -> DataFrame:
    """All-time debit, credit and signed balance per team and account key."""
    return _signed_metric(rows, ["team_id", "account"], TEAM_ACCOUNT)


def team_coa_account(rows: DataFrame) -> DataFrame:
    """All-time totals per team and chart-of-accounts class; balance is debit - credit."""
    agg = aggregate_ledger(rows, ["team_id", "coa"])
    return conform(
        agg.select(
            "team_id", F.col("coa").cast("string").alias("account"), "debit", "credit",
            (F.col("debit") - F.col("credit")).alias("balance"),
        ),
        TEAM_ACCOUNT,
    )


def team_account_table(rows: DataFrame) -> DataFrame:
    """The published team account table: per-key rows and per-class rows together.

    Both grains roll up from one aggregation of the entries at the finest grain.
    """
    grain = ledger_grain(rows)
    return team_account(grain).unionByName(team_coa_account(grain))


def daily_cash_flow(rows: DataFrame, cash_accounts: tuple[str, ...] = settings.CASH_ACCOUNTS) -> DataFrame:
    """Daily team account metric of the cash accounts."""
    return daily_team_account(rows.where(F.col("account").isin(*cash_accounts)))


def _daily_team_total(rows: DataFrame, accounts: tuple[str, ...]) -> DataFrame:
    agg = aggregate_ledger(rows.where(F.col("account").isin(*accounts)), ["day", "team_id"])
    return conform(agg.withColumn("balance", F.col("debit") - F.col("credit")), DAILY_TEAM_TOTAL)


def daily_all_cash(rows: DataFrame, cash_accounts: tuple[str, ...] = settings.CASH_ACCOUNTS) -> DataFrame:
    """Cash accounts combined per day and team; balance is debit - credit."""
    return _daily_team_total(rows, cash_accounts)


def daily_all_stock(rows: DataFrame, stock_accounts: tuple[str, ...] = settings.STOCK_ACCOUNTS) -> DataFrame:
    """Stock accounts combined per day and team; balance is debit - credit."""
    return _daily_team_total(rows, stock_accounts)


def liability_diff(to_team: DataFrame, own_account: str, mirror_account: str) -> DataFrame:
    """Rows of ``own_account`` checked against the counterparty's mirror row that day.

    For a row P (team A books ``own_account`` against team B) the mirror row Q is B's
    ``mirror_account`` row against A on the same day; a missing Q counts 0.
    amount = P + Q, mismatch = P - Q.
    """
    is_own = F.col("account") == F.lit(own_account)
    # A mirror row is filed under the pair of teams that it answers, so both meet in one group.
    pairs = to_team.where(F.col("account").isin(own_account, mirror_account)).select(
        "day",
        F.when(is_own, F.col("team_id")).otherwise(F.col("to_team_id")).alias("team_id"),
        F.when(is_own, F.col("to_team_id")).otherwise(F.col("team_id")).alias("to_team_id"),
        F.when(is_own, F.col("balance")).alias("own"),
        F.when(~is_own, F.col("balance")).alias("mirror"),
    )
    met = pairs.groupBy("day", "team_id", "to_team_id").agg(
        F.max("own").alias("own"), F.coalesce(F.max("mirror"), F.lit(0)).alias("mirror"))
    return conform(
        met.where(F.col("own").isNotNull()).select(
            "day", "team_id", "to_team_id",
            (F.col("own") + F.col("mirror")).alias("amount"), (F.col("own") - F.col("mirror")).alias("mismatch"),
        ),
        LIABILITY_DIFF,
    )


def payable_diff(to_team: DataFrame) -> DataFrame:
    """Payables one team books to another, against the other's receivable that day."""
    return liability_diff(to_team, settings.PAYABLE_ACCOUNT, settings.RECEIVABLE_ACCOUNT)


def receivable_diff(to_team: DataFrame) -> DataFrame:
    """Receivables one team books to another, against the other's payable that day."""
    return liability_diff(to_team, settings.RECEIVABLE_ACCOUNT, settings.PAYABLE_ACCOUNT)


def daily_trial_balance(rows: DataFrame) -> DataFrame:
    """Whole-ledger debit against credit per day over the entries the metrics use."""
    agg = aggregate_ledger(rows, ["day"])
    return conform(
        agg.select(
            "day", "entry_count", F.col("debit").alias("total_debit"),
            F.col("credit").alias("total_credit"),
            (F.col("debit") - F.col("credit")).alias("difference"),
        ),
        DAILY_TRIAL_BALANCE,
    )


ACCOUNT_BALANCE_HISTORY = "team_id bigint, account_id bigint, at date, amount decimal(38,2)"


def account_balance_history(enriched: DataFrame) -> DataFrame:
    """Closing balance of every known account after each day on which it was posted to.

    The running sum goes over an account's daily sums, so a busy account costs no more
    than one row per day.
    """
    known = enriched.where(F.col("account_key").isNotNull())
    change = F.coalesce("debit", F.lit(0)) - F.coalesce("credit", F.lit(0))
    daily = known.groupBy("account_id", "day").agg(
        F.max("to_team_id").alias("team_id"), F.max("balance_type").alias("balance_type"), F.sum(change).alias("change"))
    so_far = F.sum("change").over(
        Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    side = F.when(F.col("balance_type") == settings.DEBIT_SIDE, 1).when(
        F.col("balance_type") == settings.CREDIT_SIDE, -1).otherwise(0)
    return conform(daily.select("team_id", "account_id", F.col("day").alias("at"), (so_far * side).alias("amount")),
                   ACCOUNT_BALANCE_HISTORY)


# --- shop metrics --------------------------------------------------------------------

def shop_rows(shop_entries: DataFrame,
              shop_accounts: tuple[str, ...] = settings.SHOP_ACCOUNTS) -> DataFrame:
    """Entries with a shop on a shop account, failing on an unknown balance type."""
    rows = shop_entries.where(F.col("shop_id").isNotNull() & F.col("account_key").isin(*shop_accounts))
    known = F.col("balance_type").isin(settings.DEBIT_SIDE, settings.CREDIT_SIDE)
    checked = F.when(known, F.col("balance_type")).otherwise(
        F.raise_error(F.concat(
            F.lit("shop ledger entry "), F.col("id").cast("string"),
            F.lit(" has an unknown balance type: "), F.coalesce(F.col("balance_type"), F.lit("NULL")),
        ))
    )
    return measure_columns(rows.withColumn("balance_type", checked))


def daily_shop(shop_entries: DataFrame,
               shop_accounts: tuple[str, ...] = settings.SHOP_ACCOUNTS) -> DataFrame:
    """Debit, credit and signed balance per day, shop and shop account."""
    return _signed_metric(shop_rows(shop_entries, shop_accounts), ["day", "shop_id", "account"], DAILY_SHOP)


def shop_closing_balance(daily: DataFrame, as_of: date = settings.CLOSING_AS_OF) -> DataFrame:
    """Dense daily closing balance per shop and account from its first day to ``as_of``.

    Days without entries get zero flows; ``last_balance`` is the running sum of balance.
    Each window partition is one shop account's calendar, bounded by the day count.
    """
    cut = daily.where(F.col("day") <= date_lit(as_of))
    calendar = cut.groupBy("shop_id", "account").agg(F.min("day").alias("_first")).select(
        "shop_id", "account", F.explode(F.sequence(F.col("_first"), date_lit(as_of))).alias("day")
    )
    dense = calendar.join(cut, ["shop_id", "account", "day"], "left")
    zero = F.lit(0).cast("decimal(28,2)")
    running = (
        Window.partitionBy("shop_id", "account").orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = dense.select(
        "day", "shop_id", "account",
        F.coalesce("debit", zero).alias("debit"),
        F.coalesce("credit", zero).alias("credit"),
        F.coalesce("balance", zero).alias("balance"),
    )
    return conform(filled.withColumn("last_balance", F.sum("balance").over(running)), SHOP_CLOSING_BALANCE)


def shop_last_balance_date(shop_entries: DataFrame,
                           shop_accounts: tuple[str, ...] = settings.SHOP_ACCOUNTS) -> DataFrame:
    """Per shop account, the entry time (epoch ms) of the entry with the greatest id."""
    rows = shop_rows(shop_entries, shop_accounts)
    last = rows.groupBy("shop_id", "account").agg(
        F.unix_millis(F.max_by("entry_time", "id")).alias("last_updated")
    )
    return conform(last, SHOP_LAST_BALANCE_DATE)


def with_metric_id(daily: DataFrame, prefix: str = settings.DAY_SHOP_ACCOUNT_PREFIX) -> DataFrame:
    """Daily shop metric rows with their path key and a 64-bit id hashed from it."""
    keyed = daily.withColumn("metric_key", metric_key(prefix, "day", "shop_id", "account"))
    return conform(keyed.withColumn("metric_id", metric_id("metric_key")), WITH_METRIC_ID)


RECEIVABLE_AGING = "shop_id bigint, day date, sales_amount decimal(38,2), open_amount decimal(38,2), age_days int"


def receivable_aging(shop_entries: DataFrame, as_of: date = settings.CLOSING_AS_OF,
                     account: str = "selling_receivable") -> DataFrame:
    """Days whose sales a shop is still owed for, with the part not covered by payments.

    All payments of a shop together cover its sales, earliest day first.  The running sum goes
    over a shop's days, not over its entries.
    """
    rows = shop_entries.where(F.col("shop_id").isNotNull() & (F.col("account_key") == F.lit(account))
                              & (F.col("day") <= date_lit(as_of)))
    amount = F.coalesce("debit", _zero_entry_amount()) - F.coalesce("credit", _zero_entry_amount())
    daily = rows.groupBy("shop_id", "day").agg(
        F.sum(F.greatest(amount, F.lit(0))).alias("sales_amount"), F.sum(F.greatest(-amount, F.lit(0))).alias("paid"))
    shop = Window.partitionBy("shop_id")
    so_far = F.sum("sales_amount").over(shop.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    uncovered = daily.withColumn("left", so_far - F.sum("paid").over(shop))
    return conform(
        uncovered.withColumn("open_amount", F.least("sales_amount", "left")).where(F.col("open_amount") > 0)
        .withColumn("age_days", F.datediff(date_lit(as_of), "day")), RECEIVABLE_AGING)


# --- exports -------------------------------------------------------------------------

def exported_metrics(rows: DataFrame) -> DataFrame:
    """The exported team metrics, keyed by path, with their latest transaction time.

    All four metric shapes roll up from one aggregation at the finest grain.
    """
    def keyed(agg: DataFrame, prefix: str, dims: list[str], balance: Column) -> DataFrame:
        return agg.select(
            F.lit(prefix).alias("metric"), metric_key(prefix, *dims).alias("metric_key"),
            "debit", "credit", balance.alias("balance"),
            F.col("transaction_created").alias("updated_at"),
        )

    rows = ledger_grain(rows)
    day_team = keyed(aggregate_ledger(rows, ["day", "team_id", "account"]),
                     settings.DAY_TEAM_ACCOUNT_PREFIX, ["day", "team_id", "account"], signed_balance())
    to_team = keyed(aggregate_ledger(rows, ["day", "team_id", "account", "to_team_id"]),
                    settings.DAY_TEAM_ACCOUNT_TOTEAM_PREFIX, ["day", "team_id", "account", "to_team_id"],
                    signed_balance())
    per_key = keyed(aggregate_ledger(rows, ["team_id", "account"]),
                    settings.TEAM_ACCOUNT_PREFIX, ["team_id", "account"], signed_balance())
    per_class = keyed(
        aggregate_ledger(rows, ["team_id", "coa"]).withColumn("account", F.col("coa").cast("string")),
        settings.TEAM_ACCOUNT_PREFIX, ["team_id", "account"], F.col("debit") - F.col("credit"),
    )
    return conform(day_team.unionByName(to_team).unionByName(per_key).unionByName(per_class), CHANGED_METRICS)


def changed_metrics(rows: DataFrame, since: datetime = settings.EXPORT_SINCE) -> DataFrame:
    """Exported metric rows whose latest transaction was created after ``since``."""
    return exported_metrics(rows).where(F.col("updated_at") > ts_lit(since))


# --- checks --------------------------------------------------------------------------

def unbalanced_transactions(entries: DataFrame) -> DataFrame:
    """Transactions whose distinct legs do not balance (no cutoff, all transactions)."""
    legs = distinct_entries(entries)
    totals = legs.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.sum(F.coalesce("debit", _zero_entry_amount())).alias("total_debit"),
        F.sum(F.coalesce("credit", _zero_entry_amount())).alias("total_credit"),
    )
    return conform(
        totals.where(F.col("total_debit") != F.col("total_credit"))
        .withColumn("difference", F.col("total_debit") - F.col("total_credit")),
        UNBALANCED_TRANSACTIONS,
    )


def entry_reasons(entries: DataFrame, transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct entries with the sorted list of validation failures (empty when clean)."""
    known_tx = transactions.select(F.col("id").alias("transaction_id"), F.lit(True).alias("_known_tx")).distinct()
    known_acc = accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("_known_acc")).distinct()
    checked = distinct_entries(entries).join(known_tx, "transaction_id", "left").join(
        known_acc, "account_id", "left"
    )
    debit, credit = F.col("debit"), F.col("credit")
    reasons = F.array(
        F.when(F.col("_known_tx").isNull(), F.lit("unknown_transaction")),
        F.when(F.col("_known_acc").isNull(), F.lit("unknown_account")),
        F.when(debit.isNull() | credit.isNull(), F.lit("null_amount")),
        F.when((debit < 0) | (credit < 0), F.lit("negative_amount")),
        F.when((debit != 0) & (credit != 0), F.lit("two_sided")),
    )
    return checked.withColumn(
        "reasons", F.array_sort(F.filter(reasons, lambda r: r.isNotNull()))
    ).drop("_known_tx", "_known_acc")


def journal_entry_quarantine(entries: DataFrame, transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Entries failing validation, each with every reason, sorted alphabetically."""
    checked = entry_reasons(entries, transactions, accounts)
    return conform(checked.where(F.size("reasons") > 0), JOURNAL_ENTRY_QUARANTINE)


def clean_entries(entries: DataFrame, transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct entries that pass every validation."""
    checked = entry_reasons(entries, transactions, accounts)
    return checked.where(F.size("reasons") == 0).drop("reasons").select(entries.columns)


def closing_vs_receivable(last_daily_shop: DataFrame, closing: DataFrame,
                          as_of: date = settings.CLOSING_AS_OF,
                          account: str = "selling_receivable") -> DataFrame:
    """Per shop, revenue on hold from orders beside the receivable closing balance."""
    holds = last_daily_shop.where(F.col("shop_id").isNotNull()).select(
        F.col("shop_id").alias("_h_shop"), "hold_amount"
    )
    receivable = closing.where(
        (F.col("account") == F.lit(account)) & (F.col("day") == date_lit(as_of)) & F.col("shop_id").isNotNull()
    ).select(F.col("shop_id").alias("_b_shop"), F.col("last_balance").alias("receivable_balance"))
    joined = holds.join(receivable, F.col("_h_shop") == F.col("_b_shop"), "full")
    zero = F.lit(0).cast("decimal(38,2)")
    return conform(
        joined.select(
            F.coalesce("_h_shop", "_b_shop").alias("shop_id"), "hold_amount", "receivable_balance",
            (F.coalesce("hold_amount", zero) - F.coalesce("receivable_balance", zero)).alias("gap"),
        ),
        "shop_id bigint, hold_amount decimal(38,2), receivable_balance decimal(38,2), gap decimal(38,2)",
    )

