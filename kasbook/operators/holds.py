"""Order holds: how many orders, and how much revenue, are created but not closed.

The flows are built from two sources: ``orders`` (current state of each order,
the ``shop_orders`` table) and ``status_log`` (status events, ``order_status_log``).

* created and completed logs: one row per eligible order, at its creation time and
  at its first closing event;
* daily flows per team or shop, aligned by a full outer join;
* running backlogs (cumulative created minus closed) per key and day;
* open orders from the current status, and the reconciliation of the two views.

Team and shop variants share one implementation with the key column as argument.
All windows are partitioned by the team or shop key and run over daily rows, so a
partition holds one row per key and day however many orders a hot key carries.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.functions.columns import conform, ts_lit, utc_day
from kasbook.functions.frames import drop_copies
from kasbook.functions.money import rupiah_text

ORDER_CREATED_LOG = (
    "order_id bigint, team_id bigint, shop_id bigint, user_id bigint, at timestamp, "
    "revenue_amount decimal(18,2)"
)
ORDER_COMPLETED_LOG = (
    "team_id bigint, shop_id bigint, user_id bigint, order_id bigint, at timestamp, "
    "change_count bigint, revenue_amount decimal(18,2)"
)
FLOW_LOG = "{key} bigint, day date, tx_count bigint, revenue_amount decimal(28,2)"
HOLDS_LOG = (
    "{key} bigint, day date, completed_count bigint, completed_revenue_amount decimal(28,2), "
    "created_count bigint, created_revenue_amount decimal(28,2)"
)
DAILY_HOLDS = HOLDS_LOG + ", hold_count bigint, hold_amount decimal(38,2), sync_at timestamp"
CREATED_DAILY_ORDER_HOLDS = (
    "day date, team_id bigint, shop_id bigint, user_id bigint, tx_count bigint, "
    "revenue_amount decimal(28,2)"
)
KEY_ORDER_HOLDS = "{key} bigint, tx_count bigint, revenue_amount decimal(38,2)"
DAILY_TEAM_ORDER_HOLDS = "team_id bigint, day date, tx_count bigint, revenue_amount decimal(38,2)"
HOLD_ERR = "{key} bigint, hold_count_err bigint, hold_amount_err decimal(38,2), sync_at timestamp"
PREPARED_DAILY = (
    "day date, team_id bigint, shop_id bigint, created_by_id bigint, created_count bigint, "
    "created_revenue_amount decimal(28,2), completed_count bigint, completed_revenue_amount decimal(28,2)"
)
REVERSE_TEAM_HOLDS = (
    "day date, team_id bigint, created_count bigint, created_revenue_amount decimal(38,2), "
    "completed_count bigint, completed_revenue_amount decimal(38,2), hold_count bigint, "
    "hold_amount decimal(38,2)"
)
REVERSE_SHOP_HOLDS = (
    "day date, shop_id bigint, created_count bigint, created_revenue_amount decimal(38,2), "
    "completed_count bigint, completed_revenue_amount decimal(38,2), hold_amount decimal(38,2)"
)
TEAM_HOLD_REPORT = (
    "row_no int, day date, created_count bigint, created_amount_text string, completed_count bigint, "
    "completed_amount_text string, hold_count bigint, hold_amount_text string"
)
PROBLEM_ORDER_HOLDS = (
    "team_id bigint, problem_count bigint, problem_amount decimal(28,2), oldest_created_at timestamp"
)
ORDER_STATUS_DRIFT = (
    "order_id bigint, status string, last_status string, last_at timestamp, event_count bigint"
)
ORDER_STATUS_FLOW = (
    "team_id bigint, status string, next_status string, stay_count bigint, avg_hours double, max_hours double"
)
TOP_SHOPS_BY_HOLD = "rank_no int, shop_id bigint, day date, hold_count bigint, hold_amount decimal(38,2)"


def _zero_count() -> Column:
    return F.lit(0).cast("bigint")


def _zero_amount() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def _sync_at(sync_at: datetime | Column | None) -> Column:
    if sync_at is None:
        return F.current_timestamp()
    if isinstance(sync_at, Column):
        return sync_at
    return ts_lit(sync_at)


def eligible(cutoff: datetime = settings.ORDER_CUTOFF) -> Column:
    """Real, whole orders created after ``cutoff``; NULL flags exclude the order."""
    return (
        (F.col("is_partial") == F.lit(False))
        & (F.col("is_order_fake") == F.lit(False))
        & (F.col("created_at") > ts_lit(cutoff))
    )


def order_created_log(orders: DataFrame, cutoff: datetime = settings.ORDER_CUTOFF) -> DataFrame:
    """One row per eligible order at its creation time."""
    return conform(
        orders.where(eligible(cutoff)).select(
            F.col("id").alias("order_id"),
            "team_id",
            F.col("order_mp_id").alias("shop_id"),
            F.col("created_by_id").alias("user_id"),
            F.col("created_at").alias("at"),
            F.col("order_mp_total").alias("revenue_amount"),
        ),
        ORDER_CREATED_LOG,
    )


def first_closing_events(status_log: DataFrame,
                         closing: tuple[str, ...] = settings.CLOSING_STATUSES) -> DataFrame:
    """Per order: earliest closing event time and number of distinct closing events."""
    events = drop_copies(status_log.where(F.col("order_status").isin(*closing)))
    return events.groupBy("order_id").agg(
        F.min("timestamp").alias("at"), F.count(F.lit(1)).alias("change_count")
    )


def closed_orders(orders: DataFrame, status_log: DataFrame,
                  cutoff: datetime = settings.ORDER_CUTOFF,
                  closing: tuple[str, ...] = settings.CLOSING_STATUSES) -> DataFrame:
    """Eligible orders with a closing event, keeping the order's creation time."""
    closings = first_closing_events(status_log, closing)
    eligible_orders = orders.where(eligible(cutoff)).select(
        F.col("id").alias("order_id"),
        "team_id",
        F.col("order_mp_id").alias("shop_id"),
        F.col("created_by_id").alias("user_id"),
        "created_at",
        F.col("order_mp_total").alias("revenue_amount"),
    )
    return closings.join(eligible_orders, "order_id")


def order_completed_log(orders: DataFrame, status_log: DataFrame,
                        cutoff: datetime = settings.ORDER_CUTOFF,
                        closing: tuple[str, ...] = settings.CLOSING_STATUSES) -> DataFrame:
    """One row per eligible order that has a closing event, at its first closing time."""
    return conform(closed_orders(orders, status_log, cutoff, closing), ORDER_COMPLETED_LOG)


def flow_log(log: DataFrame, key: str) -> DataFrame:
    """Orders and revenue per key and UTC day of ``at`` (created or completed flow)."""
    daily = log.groupBy(F.col(key), utc_day("at").alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("revenue_amount").alias("revenue_amount")
    )
    return conform(daily, FLOW_LOG.format(key=key))


def order_holds_log(created: DataFrame, completed: DataFrame, key: str) -> DataFrame:
    """Created and closed flows aligned per key and day; a missing side counts 0.

    A full outer join on plain equality, so NULL keys or days never match and can
    give two rows with the same values.
    """
    a = created.select(
        F.col(key).alias("a_key"), F.col("day").alias("a_day"),
        F.col("tx_count").alias("a_count"), F.col("revenue_amount").alias("a_amount"),
    )
    b = completed.select(
        F.col(key).alias("b_key"), F.col("day").alias("b_day"),
        F.col("tx_count").alias("b_count"), F.col("revenue_amount").alias("b_amount"),
    )
    joined = a.join(b, (F.col("a_key") == F.col("b_key")) & (F.col("a_day") == F.col("b_day")), "full")
    return conform(
        joined.select(
            F.coalesce("a_key", "b_key").alias(key),
            F.coalesce("a_day", "b_day").alias("day"),
            F.coalesce("b_count", _zero_count()).alias("completed_count"),
            F.coalesce("b_amount", _zero_amount()).alias("completed_revenue_amount"),
            F.coalesce("a_count", _zero_count()).alias("created_count"),
            F.coalesce("a_amount", _zero_amount()).alias("created_revenue_amount"),
        ),
        HOLDS_LOG.format(key=key),
    )


def daily_holds(holds_log: DataFrame, key: str, sync_at: datetime | Column | None = None) -> DataFrame:
    """Running backlog per key: cumulative created minus closed up to each day.

    The frame is the default RANGE frame, so rows sharing a day are all included and
    NULL days (sorted last) cover the whole partition.
    """
    running = Window.partitionBy(key).orderBy(F.col("day").asc_nulls_last())
    return conform(
        holds_log.select(
            "*",
            F.sum(F.col("created_count") - F.col("completed_count")).over(running).alias("hold_count"),
            F.sum(F.col("created_revenue_amount") - F.col("completed_revenue_amount"))
            .over(running).alias("hold_amount"),
            _sync_at(sync_at).alias("sync_at"),
        ),
        DAILY_HOLDS.format(key=key),
    )


def last_daily_holds(daily: DataFrame, key: str) -> DataFrame:
    """Each non-NULL key's row on its latest non-NULL day."""
    latest = F.max("day").over(Window.partitionBy(key))
    return conform(
        daily.where(F.col(key).isNotNull())
        .withColumn("_latest", latest)
        .where(F.col("day") == F.col("_latest")),
        DAILY_HOLDS.format(key=key),
    )


def created_daily_order_holds(orders: DataFrame, cutoff: datetime = settings.ORDER_CUTOFF,
                              not_open: tuple[str, ...] = settings.NOT_OPEN_STATUSES) -> DataFrame:
    """Open eligible orders (by current status) per creation day, team, shop and creator."""
    open_orders = orders.where(
        eligible(cutoff) & F.col("status").isNotNull() & ~F.col("status").isin(*not_open)
    )
    return conform(
        open_orders.groupBy(
            utc_day("created_at").alias("day"),
            F.col("team_id"),
            F.col("order_mp_id").alias("shop_id"),
            F.col("created_by_id").alias("user_id"),
        ).agg(F.count(F.lit(1)).alias("tx_count"), F.sum("order_mp_total").alias("revenue_amount")),
        CREATED_DAILY_ORDER_HOLDS,
    )


def key_order_holds(created_daily: DataFrame, key: str) -> DataFrame:
    """Open orders and revenue per team or shop."""
    return conform(
        created_daily.groupBy(key).agg(
            F.sum("tx_count").alias("tx_count"), F.sum("revenue_amount").alias("revenue_amount")
        ),
        KEY_ORDER_HOLDS.format(key=key),
    )


def daily_team_order_holds(created_daily: DataFrame) -> DataFrame:
    """Open orders and revenue per team and creation day."""
    return conform(
        created_daily.groupBy("team_id", "day").agg(
            F.sum("tx_count").alias("tx_count"), F.sum("revenue_amount").alias("revenue_amount")
        ),
        DAILY_TEAM_ORDER_HOLDS,
    )


def hold_err(last_daily: DataFrame, key_holds: DataFrame, key: str,
             sync_at: datetime | Column | None = None) -> DataFrame:
    """Backlog on each key's latest day minus its orders open now.

    Every key of the backlog is kept; a key without open orders gets NULL errors.
    """
    open_now = key_holds.select(
        F.col(key).alias("_open_key"), F.col("tx_count").alias("_open_count"),
        F.col("revenue_amount").alias("_open_amount"),
    )
    joined = last_daily.join(open_now, F.col(key) == F.col("_open_key"), "left")
    return conform(
        joined.select(
            F.col(key),
            (F.col("hold_count") - F.col("_open_count")).alias("hold_count_err"),
            (F.col("hold_amount") - F.col("_open_amount")).alias("hold_amount_err"),
            _sync_at(sync_at).alias("sync_at"),
        ),
        HOLD_ERR.format(key=key),
    )


def prepared_daily(orders: DataFrame, status_log: DataFrame,
                   cutoff: datetime = settings.ORDER_CUTOFF,
                   created_status: str = settings.PREPARED_CREATED_STATUS,
                   closing: tuple[str, ...] = settings.PREPARED_CLOSING_STATUSES) -> DataFrame:
    """Status events per event day, team, shop and creator: created against closing.

    Every distinct event counts, so an order can count more than once.  Only the
    creation cutoff applies; partial and fake orders are included.
    """
    events = drop_copies(status_log.where(F.col("order_status").isin(created_status, *closing)))
    recent = orders.where(F.col("created_at") > ts_lit(cutoff)).select(
        F.col("id").alias("order_id"), "team_id", F.col("order_mp_id").alias("shop_id"),
        "created_by_id", "order_mp_total",
    )
    joined = events.join(recent, "order_id")
    is_created = F.col("order_status") == F.lit(created_status)
    is_closing = F.col("order_status").isin(*closing)
    daily = joined.groupBy(
        utc_day("timestamp").alias("day"), "team_id", "shop_id", "created_by_id"
    ).agg(
        F.count_if(is_created).alias("created_count"),
        F.sum(F.when(is_created, F.col("order_mp_total"))).alias("created_revenue_amount"),
        F.count_if(is_closing).alias("completed_count"),
        F.sum(F.when(is_closing, F.col("order_mp_total"))).alias("completed_revenue_amount"),
    )
    return conform(daily, PREPARED_DAILY)


def reverse_holds(prepared: DataFrame, key: str) -> DataFrame:
    """Prepared events per key and day, with backlog accumulated from the newest day back.

    NULL days come first in the descending order.  A day with only one kind of event
    has a NULL amount difference, which the running amount skips.
    """
    daily = prepared.groupBy("day", key).agg(
        F.sum("created_count").alias("created_count"),
        F.sum("created_revenue_amount").alias("created_revenue_amount"),
        F.sum("completed_count").alias("completed_count"),
        F.sum("completed_revenue_amount").alias("completed_revenue_amount"),
    )
    backwards = Window.partitionBy(key).orderBy(F.col("day").desc_nulls_first())
    out = daily.select(
        "*",
        F.sum(F.col("created_count") - F.col("completed_count")).over(backwards).alias("hold_count"),
        F.sum(F.col("created_revenue_amount") - F.col("completed_revenue_amount"))
        .over(backwards).alias("hold_amount"),
    )
    return conform(out, REVERSE_TEAM_HOLDS if key == "team_id" else REVERSE_SHOP_HOLDS)


def team_hold_report(daily_team: DataFrame, team_id: int = settings.REPORT_TEAM) -> DataFrame:
    """One team's daily backlog in day order, with money as rupiah text."""
    in_order = Window.partitionBy("team_id").orderBy(F.col("day").asc_nulls_last())
    report = daily_team.where(F.col("team_id") == F.lit(team_id)).select(
        F.row_number().over(in_order).alias("row_no"),
        "day",
        "created_count",
        rupiah_text("created_revenue_amount").alias("created_amount_text"),
        "completed_count",
        rupiah_text("completed_revenue_amount").alias("completed_amount_text"),
        "hold_count",
        rupiah_text("hold_amount").alias("hold_amount_text"),
    )
    return conform(report, TEAM_HOLD_REPORT).orderBy("row_no")


def team_holds_report(daily_team: DataFrame, daily_open: DataFrame,
                      team_id: int = settings.REPORT_TEAM) -> DataFrame:
    """One team's backlog ('backlog') and open-order ('open') history by day."""
    backlog = daily_team.where(F.col("team_id") == F.lit(team_id)).select(
        F.lit("backlog").alias("report"), "team_id", "day",
        F.col("hold_count").alias("count"), rupiah_text("hold_amount").alias("amount_text"),
    )
    open_now = daily_open.where(F.col("team_id") == F.lit(team_id)).select(
        F.lit("open").alias("report"), "team_id", "day",
        F.col("tx_count").alias("count"), rupiah_text("revenue_amount").alias("amount_text"),
    )
    in_order = Window.partitionBy("report", "team_id").orderBy(F.col("day").asc_nulls_last())
    report = backlog.unionByName(open_now).withColumn("row_no", F.row_number().over(in_order))
    return conform(
        report, "report string, row_no int, day date, count bigint, amount_text string"
    ).orderBy("report", "row_no")


def problem_order_holds(orders: DataFrame, cutoff: datetime = settings.ORDER_CUTOFF,
                        problem: str = settings.PROBLEM_STATUS) -> DataFrame:
    """Eligible orders in problem status per team: neither closed nor open."""
    return conform(
        orders.where(eligible(cutoff) & (F.col("status") == F.lit(problem)))
        .groupBy("team_id")
        .agg(
            F.count(F.lit(1)).alias("problem_count"),
            F.sum("order_mp_total").alias("problem_amount"),
            F.min("created_at").alias("oldest_created_at"),
        ),
        PROBLEM_ORDER_HOLDS,
    )


def order_status_drift(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Orders whose current status differs from their latest usable event's status.

    The latest event has the greatest timestamp, ties broken by the greater id; events
    with a NULL status or time are not usable.  NULL differs from any value and two
    NULLs are equal.
    """
    usable = drop_copies(
        status_log.where(F.col("order_status").isNotNull() & F.col("timestamp").isNotNull()))
    latest = usable.groupBy("order_id").agg(
        F.max(F.struct("timestamp", "id", "order_status")).alias("_latest"),
        F.count(F.lit(1)).alias("event_count"),
    )
    joined = orders.select(F.col("id").alias("order_id"), "status").join(latest, "order_id", "left")
    drift = joined.where(~F.col("status").eqNullSafe(F.col("_latest.order_status"))).select(
        "order_id",
        "status",
        F.col("_latest.order_status").alias("last_status"),
        F.col("_latest.timestamp").alias("last_at"),
        F.coalesce("event_count", _zero_count()).alias("event_count"),
    )
    return conform(drift, ORDER_STATUS_DRIFT)


def top_shops_by_hold(last_daily_shop: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` shops with the largest revenue on hold on their latest day."""
    ranked = (
        last_daily_shop.where(F.col("hold_amount").isNotNull())
        .orderBy(F.col("hold_amount").desc(), F.col("shop_id").asc())
        .limit(top)
    )
    # The window runs over the ``top`` rows left after the limit.
    order = Window.orderBy(F.col("hold_amount").desc(), F.col("shop_id").asc())
    return conform(
        ranked.withColumn("rank_no", F.row_number().over(order)), TOP_SHOPS_BY_HOLD
    ).orderBy("rank_no")


def order_status_flow(orders: DataFrame, status_log: DataFrame,
                      cutoff: datetime = settings.ORDER_CUTOFF) -> DataFrame:
    """Stays of eligible orders in each status, by team and by the status that ended them.

    Events run by time, ties by id; successive events with one status are one stay, which ends
    at the order's next event with another.  A stay that has not ended has no next status and
    no hours.  The join and both windows share one exchange by order, whose partitions hold
    the few events of each order.
    """
    teams = orders.where(eligible(cutoff)).select(F.col("id").alias("order_id"), "team_id")
    events = drop_copies(status_log.where(F.col("order_status").isNotNull() & F.col("timestamp").isNotNull()))
    in_order = Window.partitionBy("order_id").orderBy("at", "id")
    known = events.join(teams, "order_id").select(
        "order_id", "team_id", "id", F.col("order_status").alias("status"), F.col("timestamp").alias("at"))
    entered = known.withColumn("before", F.lag("status").over(in_order)).where(
        F.col("before").isNull() | (F.col("before") != F.col("status")))
    stays = entered.select(
        "team_id", "status", F.lead("status").over(in_order).alias("next_status"),
        ((F.unix_micros(F.lead("at").over(in_order)) - F.unix_micros("at")) / F.lit(3.6e9)).alias("hours"))
    return conform(stays.groupBy("team_id", "status", "next_status").agg(
        F.count(F.lit(1)).alias("stay_count"), F.avg("hours").alias("avg_hours"), F.max("hours").alias("max_hours")),
        ORDER_STATUS_FLOW)
