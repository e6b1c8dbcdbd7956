"""Streams and incremental runs equal the batch queries for any split and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from kasbook.plans import ledger_jobs, cdc_jobs
from kasbook.sources.tables import Sources


def land(df, folder, name, parts, seed=7):
    """Write ``df`` as ``parts`` Parquet files named ``name-<i>.parquet``, rows in random order."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"stage-{name}-{i}"))
        (stage_file,) = [f for f in os.listdir(os.path.join(folder, f"stage-{name}-{i}")) if f.endswith(".parquet")]
        os.link(os.path.join(folder, f"stage-{name}-{i}", stage_file), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def src(spark, sf001):
    return Sources(spark, sf001)


def test_ledger_stream_equals_batch_across_restart(spark, src, sf001, tmp_path):
    from kasbook.streaming.ledger import LedgerState
    from kasbook.streaming.ledger_stream import journal_stream, start_ledger_stream

    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    entries = src.journal_entries
    first, second = entries.where(F.col("id") % 2 == 0), entries.where(F.col("id") % 2 == 1)
    land(first, landing, "journal_entries_a", 3)
    state = LedgerState(spark, str(tmp_path / "state"), src.ledger_transactions, src.ledger_accounts,
                        src.transaction_shops)
    checkpoint = str(tmp_path / "checkpoint")
    start_ledger_stream(journal_stream(spark, landing, files_per_trigger=1), state, checkpoint).awaitTermination()
    # more files arrive, some repeating rows already seen; the stream restarts from its checkpoint
    land(second.unionByName(first.limit(50)), landing, "journal_entries_b", 2, seed=3)
    start_ledger_stream(journal_stream(spark, landing, files_per_trigger=1), state, checkpoint).awaitTermination()
    assert state.last_applied() >= 4
    assert same(state.table("daily_team_to_team_account"), ledger_jobs.daily_team_to_team_account(spark, sf001))
    assert same(state.table("shop_closing_balance"), ledger_jobs.shop_closing_balance(spark, sf001))
    assert same(state.table("team_account_table"), ledger_jobs.team_account_table(spark, sf001))
    assert same(state.table("payable_diff"), ledger_jobs.payable_diff(spark, sf001))
    assert same(state.table("shop_last_balance_date"), ledger_jobs.shop_last_balance_date(spark, sf001))


def test_ledger_worker_resumes_without_double_counting(spark, src, sf001, tmp_path):
    from kasbook.streaming.ledger import LedgerState
    from kasbook.streaming.ledger_stream import LedgerWorker

    root = str(tmp_path / "worker")

    def worker():
        state = LedgerState(spark, f"{root}/metrics", src.ledger_transactions, src.ledger_accounts,
                            src.transaction_shops)
        return state, LedgerWorker(spark, src.journal_entries, state, root, poll_rows=500)

    state, first = worker()
    first.run(max_polls=3)  # stops part way
    state, second = worker()
    second.run(stop_when_idle=True)
    assert same(state.table("daily_team_to_team_account"), ledger_jobs.daily_team_to_team_account(spark, sf001))
    assert same(state.table("daily_shop"), ledger_jobs.daily_shop(spark, sf001))


def test_capture_takes_messages_in_any_order(spark, src, sf001, tmp_path):
    from kasbook.streaming.cdc import Capture, message_stream, start_capture

    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    messages = src.wal_messages
    middle = messages.agg(F.percentile_approx("lsn", 0.5)).collect()[0][0]
    upper = messages.agg(F.percentile_approx("lsn", 0.75)).collect()[0][0]
    capture = Capture(spark, str(tmp_path / "capture"), src.wal_relations, event_time_us=1_772_323_200_000_000)
    # the end of the log lands first
    land(messages.where(F.col("lsn") > upper), landing, "wal_messages_a", 1)
    start_capture(message_stream(spark, landing), capture).awaitTermination()
    # then, after a restart, the middle with repeated later messages, and the beginning
    repeated = messages.where(F.col("lsn") > upper).limit(20)
    land(repeated.unionByName(messages.where((F.col("lsn") > middle) & (F.col("lsn") <= upper))),
         landing, "wal_messages_b", 1)
    land(messages.where(F.col("lsn") <= middle), landing, "wal_messages_c", 1)
    start_capture(message_stream(spark, landing, files_per_trigger=1), capture).awaitTermination()
    emitted = capture.emitted()
    assert emitted.count() == emitted.select("lsn").distinct().count()
    assert same(emitted, cdc_jobs.cdc_route(spark, sf001))


def test_metrics_rebuilt_from_the_archive_equal_the_live_ones(spark, src, sf001, tmp_path):
    """The worker stops between archiving and folding; a new store starts from the archive alone."""
    from kasbook.streaming.ledger import LedgerState
    from kasbook.streaming.ledger_stream import LedgerWorker

    root = str(tmp_path / "worker")

    def worker(metrics):
        state = LedgerState(spark, f"{root}/{metrics}", src.ledger_transactions, src.ledger_accounts, src.transaction_shops)
        return state, LedgerWorker(spark, src.journal_entries, state, root, poll_rows=500)

    live, first = worker("live")
    first.run(max_polls=2)
    _, cursor = first.poll(first.archive.cursor(), polls=1)
    rebuilt, second = worker("rebuilt")
    assert second.replay() == cursor and rebuilt.last_applied() == 3 and live.last_applied() == 2
    second.run()
    first.run()
    for metric in ("daily_team_to_team_account", "team_account_table", "shop_closing_balance"):
        assert same(rebuilt.table(metric), live.table(metric))
    assert same(rebuilt.table("daily_team_to_team_account"), ledger_jobs.daily_team_to_team_account(spark, sf001))
