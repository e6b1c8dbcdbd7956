"""Ledger jobs: each reads the source folder and returns one result table.

Each function takes the Spark session and the folder holding ``journal_entries``,
``ledger_transactions``, ``ledger_accounts`` and ``transaction_shops``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kasbook import settings
from kasbook.operators import inventory, ledger, statements
from kasbook.plans.holds_jobs import HoldTables
from kasbook.session import run_folder
from kasbook.sources.tables import Sources


def _rows(src: Sources) -> DataFrame:
    return ledger.metric_entries(src.journal_entries, src.ledger_transactions, src.ledger_accounts)


def _shop_entries(src: Sources) -> DataFrame:
    enriched = ledger.enrich_journal_entries(src.journal_entries, src.ledger_transactions, src.ledger_accounts)
    return ledger.attach_shop(enriched, src.transaction_shops)


def enrich_journal_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries of recent transactions with their account attached."""
    src = Sources(spark, source_dir)
    return ledger.enrich_journal_entries(src.journal_entries, src.ledger_transactions, src.ledger_accounts)


def attach_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched entries with at most one shop per transaction."""
    return _shop_entries(Sources(spark, source_dir))


def daily_team_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit, credit and signed balance per day, team and account key."""
    return ledger.daily_team_account(_rows(Sources(spark, source_dir)))


def daily_team_to_team_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily team account metric split by counterparty team."""
    return ledger.daily_team_to_team_account(_rows(Sources(spark, source_dir)))


def team_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time signed balance per team and account key."""
    return ledger.team_account(_rows(Sources(spark, source_dir)))


def team_coa_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time totals per team and chart-of-accounts class."""
    return ledger.team_coa_account(_rows(Sources(spark, source_dir)))


def team_account_table(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Per-key and per-class rows of each team, written as one table at ``target`` and read back."""
    rows = ledger.team_account_table(_rows(Sources(spark, source_dir)))
    path = target or run_folder(spark, "team_account_table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def daily_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily signed balance of the cash accounts per team."""
    return ledger.daily_cash_flow(_rows(Sources(spark, source_dir)))


def daily_all_cash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash accounts combined per day and team."""
    return ledger.daily_all_cash(_rows(Sources(spark, source_dir)))


def daily_all_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock accounts combined per day and team."""
    return ledger.daily_all_stock(_rows(Sources(spark, source_dir)))


def payable_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payables checked against the counterparty's receivable that day."""
    return ledger.payable_diff(ledger.daily_team_to_team_account(_rows(Sources(spark, source_dir))))


def receivable_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receivables checked against the counterparty's payable that day."""
    return ledger.receivable_diff(ledger.daily_team_to_team_account(_rows(Sources(spark, source_dir))))


def daily_trial_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-ledger debit and credit per day."""
    return ledger.daily_trial_balance(_rows(Sources(spark, source_dir)))


def account_balance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing balance of every ledger account after each day with entries."""
    src = Sources(spark, source_dir)
    return ledger.account_balance_history(
        ledger.enrich_journal_entries(src.journal_entries, src.ledger_transactions, src.ledger_accounts))


def daily_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily signed balance per shop of the shop accounts."""
    return ledger.daily_shop(_shop_entries(Sources(spark, source_dir)))


def shop_closing_balance(spark: SparkSession, source_dir: str, as_of=settings.CLOSING_AS_OF) -> DataFrame:
    """Dense daily closing balance per shop and account up to ``as_of``."""
    return ledger.shop_closing_balance(ledger.daily_shop(_shop_entries(Sources(spark, source_dir))), as_of)


def shop_last_balance_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry time of the last processed entry per shop account."""
    return ledger.shop_last_balance_date(_shop_entries(Sources(spark, source_dir)))


def receivable_aging(spark: SparkSession, source_dir: str, as_of=settings.CLOSING_AS_OF) -> DataFrame:
    """Per shop and day of sale, the money still owed on ``as_of`` and how old it is."""
    return ledger.receivable_aging(_shop_entries(Sources(spark, source_dir)), as_of)


def monthly_team_statements(spark: SparkSession, source_dir: str, as_of=settings.CLOSING_AS_OF) -> DataFrame:
    """Income statement and balance sheet of every team and month up to that of ``as_of``."""
    return statements.monthly_team_statements(_rows(Sources(spark, source_dir)), as_of)


def stock_value_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The value of each team's stock in the warehouses beside its stock accounts."""
    src = Sources(spark, source_dir)
    latest = inventory.inventory_latest_state(inventory.inventory_changes(src.inventory_log))
    return statements.stock_value_reconciliation(latest, ledger.team_account(_rows(src)))


def with_metric_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily shop metric rows with path keys and ids."""
    return ledger.with_metric_id(ledger.daily_shop(_shop_entries(Sources(spark, source_dir))))


def changed_metrics(spark: SparkSession, source_dir: str, since=settings.EXPORT_SINCE) -> DataFrame:
    """Exported team metric rows updated after ``since``."""
    return ledger.changed_metrics(_rows(Sources(spark, source_dir)), since)


def unbalanced_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose legs do not balance."""
    return ledger.unbalanced_transactions(Sources(spark, source_dir).journal_entries)


def journal_entry_quarantine_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries failing validation, with their reasons (not written anywhere)."""
    src = Sources(spark, source_dir)
    return ledger.journal_entry_quarantine(src.journal_entries, src.ledger_transactions, src.ledger_accounts)


def shop_hold_vs_receivable(spark: SparkSession, source_dir: str, as_of=settings.CLOSING_AS_OF) -> DataFrame:
    """Per shop, revenue on hold beside the selling-receivable closing balance."""
    src = Sources(spark, source_dir)
    last_shop = HoldTables(src).last_daily_holds("shop_id")
    closing = ledger.shop_closing_balance(ledger.daily_shop(_shop_entries(src)), as_of)
    return ledger.closing_vs_receivable(last_shop, closing, as_of)
