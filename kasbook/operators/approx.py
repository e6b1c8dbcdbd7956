"""Approximate order statistics: distinct creators and close-latency quantiles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.functions.columns import conform, utc_day
from kasbook.operators.holds import closed_orders, eligible

# HyperLogLog++ relative standard deviation: 2% keeps 95% of estimates within 5%.
CREATORS_RSD = 0.02
# Percentile accuracy: rank error at most 1/accuracy of the group size.
LATENCY_ACCURACY = 10_000


def approx_daily_active_creators(orders: DataFrame, cutoff: datetime = settings.ORDER_CUTOFF,
                                 rsd: float = CREATORS_RSD) -> DataFrame:
    """Estimated distinct creators per team and creation day among eligible orders."""
    daily = orders.where(eligible(cutoff)).groupBy(
        "team_id", utc_day("created_at").alias("day")
    ).agg(F.approx_count_distinct("created_by_id", rsd).alias("approx_creators"))
    return conform(daily, "team_id bigint, day date, approx_creators double")


def approx_close_latency_quantiles(orders: DataFrame, status_log: DataFrame,
                                   cutoff: datetime = settings.ORDER_CUTOFF,
                                   accuracy: int = LATENCY_ACCURACY) -> DataFrame:
    """Approximate median, p90 and p99 of hours from creation to first closing, per team."""
    closed = closed_orders(orders, status_log, cutoff).where(F.col("at").isNotNull())
    hours = (F.unix_micros("at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    per_team = closed.withColumn("latency", hours.cast("double")).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return conform(
        per_team.select(
            "team_id", "n_orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        ),
        "team_id bigint, n_orders bigint, p50 double, p90 double, p99 double",
    )
