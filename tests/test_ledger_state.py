"""A batch of the stored ledger metrics reads and rewrites only what it touches."""

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.operators import ledger
from kasbook.plans import ledger_jobs
from kasbook.sources.tables import Sources
from kasbook.streaming.ledger import LedgerState
from kasbook.streaming.ledger_stream import LedgerWorker

AS_OF = date(2026, 2, 28)


def at(day):
    return datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def books(spark):
    """Made-up books: two shops of two teams, one sale on every tenth day of eight weeks."""
    accounts = spark.createDataFrame(
        [(1, 1, "selling_receivable", 10, "debit"), (2, 2, "selling_receivable", 10, "debit"), (3, 2, "payable", 20, "credit"),
         (4, 1, "receivable", 10, "debit")], ledger_accounts())
    days = [AS_OF - timedelta(days=k) for k in range(55, 0, -5)]
    rows = [(n + 1, n % 2 + 1, n % 2 + 1, n % 2 + 1, at(day), 100, 0) for n, day in enumerate(days)]
    entries = spark.createDataFrame(rows, "id bigint, transaction_id bigint, team_id bigint, account_id bigint, entry_time timestamp, "
                                          "debit int, credit int").withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("debit", "credit")})
    transactions = spark.createDataFrame([(1, at(AS_OF)), (2, at(AS_OF)), (3, at(AS_OF))], "id bigint, created timestamp")
    shops = spark.createDataFrame([(1, 11), (2, 12)], "transaction_id bigint, shop_id bigint")
    return entries, transactions, accounts, shops


def ledger_accounts():
    return "id bigint, team_id bigint, account_key string, coa int, balance_type string"


def entry(spark, schema, id_, transaction, team, account, day, debit, credit=0):
    rows = spark.createDataFrame([(id_, transaction, team, account, at(day), debit, credit)],
                                 "id bigint, transaction_id bigint, team_id bigint, account_id bigint, entry_time timestamp, debit int, credit int")
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema])


def test_one_late_entry_reads_and_rewrites_only_its_part(spark, books, tmp_path):
    entries, transactions, accounts, shops = books
    state = LedgerState(spark, str(tmp_path / "state"), transactions, accounts, shops, as_of=AS_OF)
    state.apply_entries(entries, 1)
    late = AS_OF - timedelta(days=12)
    week = (late - date(1970, 1, 1)).days // 7
    # Everything that the late entry of shop 11 does not need becomes unreadable.
    needed = {f"bucket={week}"} | {f"bucket={r[0]}" for r in state.metrics.stored(
        where=F.col("day").isNull() & F.col("owner_id").isin(1, 11)).select("bucket").distinct().collect()}
    broken = {}
    for folder, _, files in os.walk(state.metrics.path):
        bucket, closing = os.path.basename(folder), "metric=shop_closing_balance" in folder
        if bucket.startswith("bucket=") and bucket not in needed and not (closing and int(bucket[7:]) > week):
            for name in files:
                path = os.path.join(folder, name)
                with open(path, "rb") as file:
                    broken[path] = file.read()
                with open(path, "wb") as file:
                    file.write(b"unreadable")
    assert len(broken) > 20
    more = entry(spark, entries.schema, 90, 1, 1, 1, late, 7)
    state.apply_entries(more, 2)
    written = state.metrics.stored(after=3)
    closing = written.where(F.col("metric") == "shop_closing_balance")
    assert closing.agg(F.min("day")).collect()[0][0] == late
    assert {r[0] for r in closing.select("owner_id").distinct().collect()} == {11}
    assert written.where("metric = 'daily_team_account'").count() == 1
    for path, data in broken.items():
        with open(path, "wb") as file:
            file.write(data)
    every = entries.unionByName(more)
    shop_entries = ledger.attach_shop(ledger.enrich_journal_entries(every, transactions, accounts), shops)
    expected = ledger.shop_closing_balance(ledger.daily_shop(shop_entries), AS_OF)
    found = state.table("shop_closing_balance")
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_liability_check_finds_an_answer_from_an_earlier_batch(spark, books, tmp_path):
    entries, transactions, accounts, shops = books
    state = LedgerState(spark, str(tmp_path / "state"), transactions, accounts, shops, as_of=AS_OF)
    day = AS_OF - timedelta(days=3)
    state.apply_entries(entry(spark, entries.schema, 1, 3, 1, 3, day, 0, 50), 1)  # team 1 owes team 2
    assert [(r.amount, r.mismatch) for r in state.table("payable_diff").collect()] == [(50, 50)]
    state.apply_entries(entry(spark, entries.schema, 2, 3, 2, 4, day, 30), 2)  # team 2 books less
    assert [(r.amount, r.mismatch) for r in state.table("payable_diff").collect()] == [(80, 20)]
    assert [(r.team_id, r.amount, r.mismatch) for r in state.table("receivable_diff").collect()] == [(2, 80, -20)]


def test_as_of_moves_on_past_posted_days_and_back(spark, books, tmp_path):
    entries, transactions, accounts, shops = books
    root, early = str(tmp_path / "state"), AS_OF - timedelta(days=20)

    def state(as_of):
        return LedgerState(spark, root, transactions, accounts, shops, as_of=as_of, compact_every=2)

    state(early).apply_entries(entries, 1)
    state(AS_OF).apply_entries(entry(spark, entries.schema, 91, 2, 2, 2, early - timedelta(days=30), 5), 2)
    every = entries.unionByName(entry(spark, entries.schema, 91, 2, 2, 2, early - timedelta(days=30), 5))
    shop_entries = ledger.attach_shop(ledger.enrich_journal_entries(every, transactions, accounts), shops)
    for as_of in (AS_OF, early):
        expected = ledger.shop_closing_balance(ledger.daily_shop(shop_entries), as_of)
        found = state(as_of).table("shop_closing_balance")
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_worker_exports_equal_the_changed_metrics(spark, sf001, tmp_path):
    src, root = Sources(spark, sf001), str(tmp_path / "worker")
    state = LedgerState(spark, f"{root}/metrics", src.ledger_transactions, src.ledger_accounts, src.transaction_shops)
    worker = LedgerWorker(spark, src.journal_entries, state, root, poll_rows=400)
    worker.run(max_polls=2)
    worker.export_changes(state.last_applied())
    first = worker.statistics.stored().count()
    worker.export_changes(state.last_applied())  # nothing new: no rows are read or written
    assert worker.statistics.stored().count() == first
    worker.run(stop_when_idle=True)
    expected = ledger_jobs.changed_metrics(spark, sf001, settings.EXPORT_SINCE).drop("updated_at")
    found = worker.exported().drop("updated_at")
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
