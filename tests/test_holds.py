"""Order-hold operators on hand-built rows and against reference SQL on the tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from kasbook.operators import holds
from kasbook.plans import holds_jobs, holds_sql
from tests.support import assert_same_rows, scale_dir

ORDERS = (
    "id bigint, team_id bigint, order_mp_id bigint, created_by_id bigint, created_at timestamp, "
    "order_mp_total decimal(18,2), status string, is_partial boolean, is_order_fake boolean"
)
LOG = "id bigint, order_id bigint, order_status string, timestamp timestamp"


def d(text):
    return datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def small(spark):
    # orders and status events made up for the test
    orders = spark.createDataFrame([
        (1, 1, 10, 100, d("2025-09-10 08:00:00"), Decimal(100), "completed", False, False),
        (2, 1, 10, 100, d("2025-09-10 09:00:00"), Decimal(200), "created", False, False),
        (3, 1, 11, 101, d("2025-09-11 10:00:00"), Decimal(300), "return_completed", False, False),
        (4, 1, 11, 101, d("2025-09-11 11:00:00"), Decimal(50), "problem", False, False),
        (5, 2, 20, 200, d("2025-09-10 12:00:00"), Decimal(70), "cancel", False, False),
        # partial flag unknown: not eligible
        (6, 1, 10, 100, d("2025-09-10 13:00:00"), Decimal(999), "created", None, False),
        # fake order: not eligible
        (7, 1, 10, 100, d("2025-09-10 14:00:00"), Decimal(999), "created", False, True),
        # created exactly at the cutoff instant: not eligible
        (8, 1, 10, 100, d("2025-09-09 00:00:00"), Decimal(999), "created", False, False),
    ], ORDERS)
    log = spark.createDataFrame([
        (1, 1, "completed", d("2025-09-12 08:00:00")),
        (1, 1, "completed", d("2025-09-12 08:00:00")),  # an exact copy counts once
        (2, 3, "return", d("2025-09-12 09:00:00")),
        (3, 3, "return_completed", d("2025-09-14 09:00:00")),
        (4, 4, "problem", d("2025-09-12 10:00:00")),
        (5, 5, "cancel", d("2025-09-10 18:00:00")),
        (6, 99, "completed", d("2025-09-12 08:00:00")),  # order absent from the orders table
    ], LOG)
    return orders, log


def test_daily_team_holds_running_backlog(small):
    orders, log = small
    created = holds.flow_log(holds.order_created_log(orders), "team_id")
    completed = holds.flow_log(holds.order_completed_log(orders, log), "team_id")
    daily = holds.daily_holds(holds.order_holds_log(created, completed, "team_id"), "team_id")
    got = {(r.team_id, r.day): (r.created_count, r.created_revenue_amount, r.completed_count,
                                 r.completed_revenue_amount, r.hold_count, r.hold_amount)
           for r in daily.collect()}
    assert got == {
        (1, date(2025, 9, 10)): (2, 300, 0, 0, 2, 300),
        (1, date(2025, 9, 11)): (2, 350, 0, 0, 4, 650),
        (1, date(2025, 9, 12)): (0, 0, 2, 400, 2, 250),
        (2, date(2025, 9, 10)): (1, 70, 1, 70, 0, 0),
    }


def test_completed_log_counts_distinct_closing_events(small):
    orders, log = small
    rows = {r.order_id: (r.change_count, r.at) for r in holds.order_completed_log(orders, log).collect()}
    assert rows == {1: (1, d("2025-09-12 08:00:00")), 3: (2, d("2025-09-12 09:00:00")),
                    5: (1, d("2025-09-10 18:00:00"))}


def test_hold_err_keeps_keys_without_open_orders(small):
    orders, log = small
    created = holds.flow_log(holds.order_created_log(orders), "team_id")
    completed = holds.flow_log(holds.order_completed_log(orders, log), "team_id")
    daily = holds.daily_holds(holds.order_holds_log(created, completed, "team_id"), "team_id")
    last = holds.last_daily_holds(daily, "team_id")
    open_now = holds.key_order_holds(holds.created_daily_order_holds(orders), "team_id")
    err = {r.team_id: (r.hold_count_err, r.hold_amount_err) for r in holds.hold_err(last, open_now, "team_id").collect()}
    assert err == {1: (1, Decimal(50)), 2: (None, None)}


def test_null_keys_never_match_in_the_flow_join(spark):
    created = spark.createDataFrame([(None, date(2025, 9, 10), 1, Decimal(5))], holds.FLOW_LOG.format(key="team_id"))
    completed = spark.createDataFrame([(None, date(2025, 9, 10), 1, Decimal(5))], holds.FLOW_LOG.format(key="team_id"))
    rows = holds.order_holds_log(created, completed, "team_id").collect()
    assert len(rows) == 2


def test_reverse_holds_put_null_days_first(spark):
    prepared = spark.createDataFrame([
        (date(2025, 9, 10), 1, 10, 100, 2, Decimal(10), 1, Decimal(4)),
        (date(2025, 9, 11), 1, 10, 100, 1, Decimal(6), 0, None),
        (None, 1, 10, 100, 0, None, 1, Decimal(3)),
    ], holds.PREPARED_DAILY)
    rows = {r.day: (r.hold_count, r.hold_amount) for r in holds.reverse_holds(prepared, "team_id").collect()}
    assert rows[None] == (-1, None)
    assert rows[date(2025, 9, 11)] == (0, None)
    assert rows[date(2025, 9, 10)] == (1, Decimal(6))


def test_rupiah_text(spark):
    from kasbook.functions.money import rupiah_text

    df = spark.createDataFrame([(Decimal("224923535"),), (Decimal("0.5"),), (Decimal("-123456"),), (None,)],
                               "x decimal(38,2)")
    assert [r.t for r in df.select(rupiah_text("x").alias("t")).collect()] == [
        "224.923.535,00", "0,50", "-123.456,00", None]


def test_publish_refuses_the_source_namespace(spark, sf001):
    with pytest.raises(ValueError):
        holds_jobs.publish_hold_tables(spark, sf001, sf001)


def test_failed_run_leaves_the_published_set_readable(spark, sf001, tmp_path):
    from kasbook.sources.publish import published_table

    target = str(tmp_path / "published")
    holds_jobs.team_holds_report_job(spark, sf001, target=target)
    before = published_table(spark, target, "daily_team_order_holds").collect()
    assert before

    class Failing(holds_jobs.HoldTables):
        def hold_err(self, key):
            raise RuntimeError("stopped halfway")

    tables = Failing(holds_jobs.Sources(spark, sf001))
    with pytest.raises(RuntimeError, match="stopped halfway"):
        holds_jobs.publish_hold_tables(spark, sf001, target, tables=tables)
    assert published_table(spark, target, "daily_team_order_holds").collect() == before


def test_team_report_matches_reference_sql(spark, sf001):
    assert_same_rows(holds_jobs.team_holds_report_job(spark, sf001), holds_sql.TEAM_HOLDS_REPORT_JOB_SQL, sf001)


HOLD_QUERIES = [
    "order_created_log", "order_completed_log", "team_created_log", "shop_created_log", "team_completed_log",
    "shop_completed_log", "team_order_holds_log", "shop_order_holds_log", "daily_team_holds",
    "daily_shop_holds", "last_daily_team_holds", "last_daily_shop_holds", "created_daily_order_holds",
    "created_team_order_holds", "created_shop_order_holds", "daily_team_order_holds", "team_hold_err",
    "shop_hold_err", "prepared_daily", "reverse_team_holds", "reverse_shop_holds", "team_hold_report",
    "problem_order_holds", "order_status_drift", "top_shops_by_hold", "order_status_flow",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", HOLD_QUERIES)
def test_hold_query_matches_reference_sql(spark, name, folder):
    path = scale_dir(folder)
    assert_same_rows(getattr(holds_jobs, name)(spark, path), getattr(holds_sql, name.upper() + "_SQL"), path)


def test_order_holds_batch_matches_reference_sql(spark, sf001):
    assert_same_rows(holds_jobs.order_holds_batch(spark, sf001), holds_sql.ORDER_HOLDS_BATCH_SQL, sf001)


def test_publish_tables_counts(spark, sf001):
    assert_same_rows(holds_jobs.publish_tables(spark, sf001), holds_sql.PUBLISH_TABLES_SQL, sf001)


def test_approx_creators_within_tolerance(spark, sf01):
    from pyspark.sql import functions as F

    from kasbook.functions.columns import utc_day
    from kasbook.sources.tables import Sources

    orders = Sources(spark, sf01).shop_orders
    approx = holds_jobs.approx_daily_active_creators(spark, sf01)
    exact = orders.where(holds.eligible()).groupBy("team_id", utc_day("created_at").alias("day")).agg(
        F.countDistinct("created_by_id").alias("exact"))
    key = (approx.team_id.eqNullSafe(exact.team_id)) & (approx.day == exact.day)
    joined = approx.join(exact, key, "full").select("approx_creators", "exact").collect()
    assert joined and all(r.exact is not None and r.approx_creators is not None for r in joined)
    close = sum(1 for r in joined if abs(r.approx_creators - r.exact) <= 0.05 * max(r.exact, 1))
    assert close >= 0.95 * len(joined)


def test_latency_quantiles_within_rank_tolerance(spark, sf01):
    import numpy as np

    from kasbook.operators.holds import closed_orders
    from kasbook.sources.tables import Sources

    src = Sources(spark, sf01)
    got = {r.team_id: r for r in holds_jobs.approx_close_latency_quantiles(spark, sf01).collect()}
    rows = closed_orders(src.shop_orders, src.order_status_log).where("at IS NOT NULL").select(
        "team_id", "created_at", "at").collect()
    by_team = {}
    for r in rows:
        by_team.setdefault(r.team_id, []).append((r.at - r.created_at).total_seconds() / 3600.0)
    assert set(by_team) == set(got)
    for team, values in by_team.items():
        values = np.sort(np.array(values))
        assert got[team].n_orders == len(values)
        for q, value in ((0.5, got[team].p50), (0.9, got[team].p90), (0.99, got[team].p99)):
            low = np.quantile(values, max(q - 0.01, 0), method="lower")
            high = np.quantile(values, min(q + 0.01, 1), method="higher")
            assert low - 1e-9 <= value <= high + 1e-9
