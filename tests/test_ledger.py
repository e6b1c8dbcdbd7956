"""Ledger operators on hand-built entries and against reference SQL on the tables."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kasbook.operators import ledger
from kasbook.plans import journal_jobs, ledger_jobs, ledger_sql
from kasbook.schemas import SOURCE_SCHEMAS
from kasbook.sources.tables import Sources
from tests.support import assert_same_rows, scale_dir

AS_OF = date(2026, 2, 20)


def at(day: date, hour: int = 12) -> datetime:
    return datetime(day.year, day.month, day.day, hour)


@pytest.fixture(scope="module")
def late_entry_ledger(spark):
    """Four selling-receivable entries of one shop; the third arrives late, five days back.

    The accounts, transactions and entries are made up for the test.
    """
    accounts = spark.createDataFrame([(7, 1, "selling_receivable", 10, "debit")], SOURCE_SCHEMAS["ledger_accounts"])
    transactions = spark.createDataFrame(
        [(t, datetime(2026, 2, 1)) for t in (1, 2, 3)], SOURCE_SCHEMAS["ledger_transactions"])
    shops = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], SOURCE_SCHEMAS["transaction_shops"])
    entries = spark.createDataFrame([
        (1, 1, 1, 7, at(AS_OF - timedelta(days=2)), Decimal(250), Decimal(0)),
        (2, 2, 1, 7, at(AS_OF - timedelta(days=1)), Decimal(250), Decimal(0)),
        (3, 1, 1, 7, at(AS_OF - timedelta(days=5)), Decimal(1), Decimal(0)),
        (4, 3, 1, 7, at(AS_OF), Decimal(140), Decimal(0)),
    ], SOURCE_SCHEMAS["journal_entries"])
    return entries, transactions, accounts, shops


def closing_of(entries, transactions, accounts, shops):
    shop_entries = ledger.attach_shop(ledger.enrich_journal_entries(entries, transactions, accounts), shops)
    return ledger.shop_closing_balance(ledger.daily_shop(shop_entries), AS_OF)


def test_closing_balance_with_late_entry(late_entry_ledger):
    rows = closing_of(*late_entry_ledger).orderBy("day").collect()
    assert [r.day for r in rows] == [AS_OF - timedelta(days=k) for k in range(5, -1, -1)]
    assert [r.balance for r in rows] == [1, 0, 0, 250, 250, 140]
    assert [r.last_balance for r in rows] == [1, 1, 1, 251, 501, 641]


def test_closing_balance_kept_per_entry_batch(spark, late_entry_ledger, tmp_path):
    from kasbook.streaming.ledger import LedgerState

    entries, transactions, accounts, shops = late_entry_ledger
    state = LedgerState(spark, str(tmp_path / "state"), transactions, accounts, shops, as_of=AS_OF,
                        compact_every=2)
    for batch_id, entry_id in enumerate((1, 2, 3, 4), start=1):
        state.apply_entries(entries.where(f"id = {entry_id}"), batch_id)
    rows = state.table("shop_closing_balance").orderBy("day").collect()
    assert [r.last_balance for r in rows] == [1, 1, 1, 251, 501, 641]
    assert state.metrics.base() == 2 * 4 + 1  # compacted after batches 2 and 4
    state.apply_entries(entries.where("id = 4"), 4)  # a retried batch changes nothing
    assert [r.last_balance for r in state.table("shop_closing_balance").orderBy("day").collect()][-1] == 641


@pytest.fixture(scope="module")
def liability_ledger(spark):
    """One day of books: team 1 owes team 2, team 2's mirror receivable differs by 10.

    The accounts, transactions and entries are made up for the test.
    """
    accounts = spark.createDataFrame([
        (1, 2, "payable", 20, "credit"),
        (2, 1, "receivable", 10, "debit"),
        (3, 1, "cash", 10, "debit"),
        (4, 1, "ewallet", 10, "debit"),
        (5, 1, "stock_ready", 10, "debit"),
    ], SOURCE_SCHEMAS["ledger_accounts"])
    transactions = spark.createDataFrame([(1, datetime(2026, 2, 1))], SOURCE_SCHEMAS["ledger_transactions"])
    day = at(date(2026, 2, 2))
    entries = spark.createDataFrame([
        (1, 1, 1, 1, day, Decimal(0), Decimal(100)),
        (2, 1, 2, 2, day, Decimal(90), Decimal(0)),
        (3, 1, 1, 3, day, Decimal(40), Decimal(0)),
        (4, 1, 1, 4, day, Decimal(0), Decimal(15)),
        (5, 1, 1, 5, day, Decimal(100), Decimal(0)),
        (5, 1, 1, 5, day, Decimal(100), Decimal(0)),  # an exact copy counts once
    ], SOURCE_SCHEMAS["journal_entries"])
    return ledger.metric_entries(entries, transactions, accounts)


def test_signed_balances(liability_ledger):
    rows = {(r.team_id, r.account): r.balance for r in ledger.team_account(liability_ledger).collect()}
    assert rows == {(1, "payable"): 100, (1, "cash"): 40, (1, "ewallet"): -15, (1, "stock_ready"): 100,
                    (2, "receivable"): 90}
    coa = {(r.team_id, r.account): r.balance for r in ledger.team_coa_account(liability_ledger).collect()}
    assert coa == {(1, "20"): -100, (1, "10"): 125, (2, "10"): 90}


def test_cash_and_stock_totals(liability_ledger):
    cash = {r.account: r.balance for r in ledger.daily_cash_flow(liability_ledger).collect()}
    assert cash == {"cash": 40, "ewallet": -15}
    (all_cash,) = ledger.daily_all_cash(liability_ledger).collect()
    assert (all_cash.debit, all_cash.credit, all_cash.balance) == (40, 15, 25)
    (stock,) = ledger.daily_all_stock(liability_ledger).collect()
    assert (stock.debit, stock.credit, stock.balance) == (100, 0, 100)


def test_liability_checks(liability_ledger):
    to_team = ledger.daily_team_to_team_account(liability_ledger)
    (payable,) = ledger.payable_diff(to_team).collect()
    assert (payable.team_id, payable.to_team_id, payable.amount, payable.mismatch) == (1, 2, 190, 10)
    (receivable,) = ledger.receivable_diff(to_team).collect()
    assert (receivable.team_id, receivable.to_team_id, receivable.amount, receivable.mismatch) == (2, 1, 190, -10)


def test_unknown_shop_balance_type_fails(spark, late_entry_ledger):
    entries, transactions, _, shops = late_entry_ledger
    odd_accounts = spark.createDataFrame([(7, 1, "selling_receivable", 10, "Debit")], SOURCE_SCHEMAS["ledger_accounts"])
    with pytest.raises(Exception, match="unknown balance type"):
        closing_of(entries, transactions, odd_accounts, shops).collect()


def test_team_account_table_grains_balance(spark, sf01):
    from pyspark.sql import functions as F

    table = ledger_jobs.team_account_table(spark, sf01)
    per_class = F.col("account").rlike("^[0-9]+$")
    keys = table.where(~per_class).groupBy("team_id").agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"))
    classes = table.where(per_class).groupBy("team_id").agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"))
    assert keys.exceptAll(classes).count() == 0 and classes.exceptAll(keys).count() == 0


def test_metric_keys_match_reference_sql(spark, sf01):
    assert_same_rows(ledger_jobs.with_metric_id(spark, sf01).drop("metric_id"),
                     ledger_sql.WITH_METRIC_ID_KEYS_SQL, sf01)


def test_metric_ids_are_distinct_per_key(spark, sf01):
    rows = ledger_jobs.with_metric_id(spark, sf01).select("metric_key", "metric_id").collect()
    assert len({r.metric_key for r in rows}) == len({r.metric_id for r in rows}) == len(rows)
    assert all(r.metric_key.startswith("day_shop_account/") for r in rows)


LEDGER_QUERIES = [
    "enrich_journal_entries", "attach_shop", "daily_team_account", "daily_team_to_team_account", "team_account",
    "team_coa_account", "team_account_table", "daily_cash_flow", "daily_all_cash", "daily_all_stock",
    "payable_diff", "receivable_diff", "daily_shop", "shop_closing_balance", "shop_last_balance_date",
    "changed_metrics", "unbalanced_transactions", "daily_trial_balance", "shop_hold_vs_receivable",
    "account_balance_history", "receivable_aging", "monthly_team_statements",
]


# Shop metrics fail on a shop account whose balance type is neither side.
CHECKED_SHOP_QUERIES = ("daily_shop", "shop_closing_balance", "shop_hold_vs_receivable")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", LEDGER_QUERIES)
def test_ledger_query_matches_reference_sql(spark, name, folder):
    path = scale_dir(folder)
    if folder == "odd" and name in CHECKED_SHOP_QUERIES:
        # the odd copy holds a selling-receivable account without a balance type
        with pytest.raises(Exception, match="unknown balance type"):
            getattr(ledger_jobs, name)(spark, path).collect()
        return
    assert_same_rows(getattr(ledger_jobs, name)(spark, path), getattr(ledger_sql, name.upper() + "_SQL"), path)


JOURNAL_QUERIES = [
    "incremental_scan", "journal_catch_up", "archive_batches", "upsert_metrics", "ledger_snapshot_export",
    "journal_entry_quarantine", "periodic_metric_export",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOURNAL_QUERIES)
def test_journal_query_matches_reference_sql(spark, name, folder):
    path = scale_dir(folder)
    assert_same_rows(getattr(journal_jobs, name)(spark, path), getattr(ledger_sql, name.upper() + "_SQL"), path)


def test_periodic_export_resumes_after_a_stop(spark, sf001, tmp_path):
    whole = journal_jobs.periodic_metric_export(spark, sf001, limit=300)
    target = str(tmp_path / "exports")
    for ticks in (2, 1, None, None):
        parts = journal_jobs.periodic_metric_export(spark, sf001, 300, target, ticks)
    assert whole.count() > 100 and whole.agg(F.max("tick")).collect()[0][0] > 4
    assert parts.exceptAll(whole).count() == 0 and whole.exceptAll(parts).count() == 0


def test_zeros_leave_the_version_as_it_was(spark, tmp_path):
    from kasbook.operators import rollups

    # One made-up account; the second poll adds only a zero entry.
    rows = spark.createDataFrame([(1, 5, 1, 1), (2, 0, 2, 1), (3, 2, 3, 1)], "id bigint, amount int, batch_no int, side int").select(
        "id", "batch_no", F.lit(date(2026, 1, 5)).alias("day"), F.lit(1).cast("bigint").alias("owner_id"), F.lit("cash").alias("account"),
        F.col("amount").cast("decimal(18,2)").alias("debit"), F.lit(0).cast("decimal(18,2)").alias("credit"), F.col("side").cast("tinyint"))
    changes = rollups.changes_by_poll(rows, ["day", "owner_id", "account"]).collect()
    assert sorted((r.batch_no, r.debit, r.balance) for r in changes) == [(1, 5, 5), (3, 7, 7)]


def test_jobs_write_their_tables(spark, sf01, tmp_path):
    """The stored metrics of clean and of replayed entries, and the team table with both grains."""
    src = Sources(spark, sf01)
    journal_jobs.journal_entry_quarantine(spark, sf01, str(tmp_path / "checked"))
    clean = ledger.metric_entries(src.journal_entries, src.ledger_transactions, src.ledger_accounts, clean_only=True)
    journal_jobs.replay_archive(spark, sf01, str(tmp_path / "replay"))
    ledger_jobs.team_account_table(spark, sf01, str(tmp_path / "teams"))
    for path, expected in (("checked/daily_team_account", ledger.daily_team_account(clean)),
                           ("replay/daily_team_account", ledger_jobs.daily_team_account(spark, sf01)),
                           ("teams", ledger_jobs.team_account(spark, sf01).unionByName(ledger_jobs.team_coa_account(spark, sf01)))):
        stored = spark.read.parquet(str(tmp_path / path))
        assert stored.count() > 0
        assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_replay_equals_direct_enrichment(spark, sf01):
    replayed = journal_jobs.replay_archive(spark, sf01)
    direct = ledger_jobs.attach_shop(spark, sf01)
    assert replayed.exceptAll(direct).count() == 0 and direct.exceptAll(replayed).count() == 0


def test_catch_up_equals_successive_polls(spark, sf001):
    from kasbook.sources import journal
    from kasbook.sources.tables import Sources

    entries = Sources(spark, sf001).journal_entries
    polls = journal.journal_catch_up(entries, 0, 700).collect()
    cursor, walked = 0, []
    while True:
        batch = journal.incremental_scan(entries, cursor, 700).collect()
        if not batch:
            break
        walked.append((min(r.id for r in batch), max(r.id for r in batch), len(batch)))
        cursor = batch[0].next_cursor
    assert walked == [(p.first_id, p.last_id, p.row_count) for p in polls]


def test_metrics_roll_up_to_each_other(spark, sf01):
    from pyspark.sql import functions as F

    def totals(df, keys):
        return df.groupBy(*keys).agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))

    to_team = ledger_jobs.daily_team_to_team_account(spark, sf01)
    daily = ledger_jobs.daily_team_account(spark, sf01)
    all_time = ledger_jobs.team_account(spark, sf01)
    keys = ["day", "team_id", "account"]
    assert totals(to_team, keys).exceptAll(daily.select(*keys, "debit", "credit")).count() == 0
    assert totals(daily, ["team_id", "account"]).exceptAll(
        all_time.select("team_id", "account", "debit", "credit")).count() == 0


def test_last_closing_balance_sums_daily_balances(spark, sf01):
    from pyspark.sql import functions as F

    closing = ledger_jobs.shop_closing_balance(spark, sf01)
    last = closing.where(F.col("day") == F.lit(date(2026, 2, 28))).select("shop_id", "account", "last_balance")
    daily = ledger_jobs.daily_shop(spark, sf01).where(F.col("day") <= F.lit(date(2026, 2, 28)))
    sums = daily.groupBy("shop_id", "account").agg(F.sum("balance").alias("last_balance"))
    assert last.count() > 0
    assert last.exceptAll(sums).count() == 0 and sums.exceptAll(last).count() == 0


def test_closing_calendar_extends_when_as_of_advances(spark, late_entry_ledger, tmp_path):
    from kasbook.streaming.ledger import LedgerState

    entries, transactions, accounts, shops = late_entry_ledger
    root = str(tmp_path / "state")
    LedgerState(spark, root, transactions, accounts, shops, as_of=AS_OF).apply_entries(entries, 1)
    later = LedgerState(spark, root, transactions, accounts, shops, as_of=AS_OF + timedelta(days=2))
    later.apply_entries(entries.limit(0), 2)  # no new entries, only a later day
    rows = later.table("shop_closing_balance").orderBy("day").collect()
    assert rows[-1].day == AS_OF + timedelta(days=2)
    assert [r.last_balance for r in rows[-3:]] == [641, 641, 641]


def test_source_schema_is_checked(spark, tmp_path):
    from kasbook.sources.tables import SchemaMismatch, read_source

    folder = str(tmp_path / "src")
    spark.createDataFrame([(1, "x")], "id bigint, created string").write.parquet(f"{folder}/ledger_transactions.parquet")
    with pytest.raises(SchemaMismatch, match="created"):
        read_source(spark, folder, "ledger_transactions")


def test_quarantine_and_clean_entries_split_the_journal(spark, sf01, tmp_path):
    from kasbook.sources.tables import Sources

    target = str(tmp_path / "validation")
    quarantine = journal_jobs.journal_entry_quarantine(spark, sf01, target)
    clean = spark.read.parquet(f"{target}/clean_entries")
    distinct_ids = Sources(spark, sf01).journal_entries.select("id").distinct()
    both = quarantine.select("id").unionByName(clean.select("id"))
    assert both.count() == distinct_ids.count() == both.distinct().count()
    assert both.exceptAll(distinct_ids).count() == 0


def test_clean_only_metrics_leave_out_quarantined_entries(spark, sf01):
    from pyspark.sql import functions as F

    from kasbook.sources.tables import Sources

    src = Sources(spark, sf01)
    quarantined = ledger.journal_entry_quarantine(src.journal_entries, src.ledger_transactions, src.ledger_accounts)
    rows = ledger.metric_entries(src.journal_entries, src.ledger_transactions, src.ledger_accounts, clean_only=True)
    assert rows.join(quarantined.select("id"), "id").count() == 0
    everything = ledger.metric_entries(src.journal_entries, src.ledger_transactions, src.ledger_accounts)
    kept = everything.join(quarantined.select("id"), "id", "left_anti")
    assert rows.select("id").exceptAll(kept.select("id")).count() == 0
    assert kept.select("id").exceptAll(rows.select("id")).count() == 0
    assert rows.where(F.col("debit").isNull() | F.col("credit").isNull()).count() == 0


def test_copied_transactions_and_accounts_change_nothing(spark, sf001):
    from kasbook.operators import ledger
    from kasbook.sources.tables import Sources

    src = Sources(spark, sf001)
    tables = src.journal_entries, src.ledger_transactions, src.ledger_accounts
    twice = [t.unionByName(t) for t in tables]
    for build in (ledger.enrich_journal_entries, ledger.entry_reasons):
        once, copied = build(*tables), build(*twice)
        assert copied.count() == once.count() and copied.exceptAll(once).count() == 0


def test_utc_day_is_exact_far_from_now(spark):
    from pyspark.sql import functions as F

    from kasbook.functions.columns import utc_day

    times = ["2300-01-01 23:59:59.999999", "1969-12-31 23:59:59.999999", "2026-03-01 00:00:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select("t", utc_day(F.to_timestamp("t")).alias("day"))
    assert all(str(r["day"]) == r["t"][:10] for r in rows.collect())


def test_null_keys_match_each_other(spark):
    from kasbook.functions.frames import with_keys

    rows = spark.createDataFrame([(1, None), (None, 2), (3, 3)], "a int, b int")
    keys = spark.createDataFrame([(1, None), (None, 2), (4, 3)], "a int, b int")
    assert {tuple(r) for r in with_keys(rows, keys, ["a", "b"]).collect()} == {(1, None), (None, 2)}
