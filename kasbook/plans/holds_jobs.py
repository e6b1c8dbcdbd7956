"""Order-hold jobs: each reads the source folder and returns one result table.

Each function takes the Spark session and the folder holding the source tables
(``shop_orders`` and ``order_status_log``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook import settings
from kasbook.operators import approx, holds
from kasbook.session import run_folder
from kasbook.sources import publish
from kasbook.sources.tables import Sources


class HoldTables:
    """The order-hold tables of one source snapshot, built on demand and shared."""

    def __init__(self, sources: Sources, sync_at=None, cutoff=settings.ORDER_CUTOFF):
        self.src = sources
        self.sync_at = sync_at
        self.cutoff = cutoff
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    def order_created_log(self) -> DataFrame:
        return self._get("order_created_log", lambda: holds.order_created_log(self.src.shop_orders, self.cutoff))

    def order_completed_log(self) -> DataFrame:
        return self._get("order_completed_log", lambda: holds.order_completed_log(
            self.src.shop_orders, self.src.order_status_log, self.cutoff))

    def created_log(self, key: str) -> DataFrame:
        name = "team_created_log" if key == "team_id" else "shop_created_log"
        return self._get(name, lambda: holds.flow_log(self.order_created_log(), key))

    def completed_log(self, key: str) -> DataFrame:
        name = "team_completed_log" if key == "team_id" else "shop_completed_log"
        return self._get(name, lambda: holds.flow_log(self.order_completed_log(), key))

    def holds_log(self, key: str) -> DataFrame:
        name = "team_order_holds_log" if key == "team_id" else "shop_order_holds_log"
        return self._get(name, lambda: holds.order_holds_log(self.created_log(key), self.completed_log(key), key))

    def daily_holds(self, key: str) -> DataFrame:
        name = "daily_team_holds" if key == "team_id" else "daily_shop_holds"
        return self._get(name, lambda: holds.daily_holds(self.holds_log(key), key, self.sync_at))

    def last_daily_holds(self, key: str) -> DataFrame:
        name = "last_daily_team_holds" if key == "team_id" else "last_daily_shop_holds"
        return self._get(name, lambda: holds.last_daily_holds(self.daily_holds(key), key))

    def created_daily_order_holds(self) -> DataFrame:
        return self._get("created_daily_order_holds",
                         lambda: holds.created_daily_order_holds(self.src.shop_orders, self.cutoff))

    def key_order_holds(self, key: str) -> DataFrame:
        name = "created_team_order_holds" if key == "team_id" else "created_shop_order_holds"
        return self._get(name, lambda: holds.key_order_holds(self.created_daily_order_holds(), key))

    def daily_team_order_holds(self) -> DataFrame:
        return self._get("daily_team_order_holds",
                         lambda: holds.daily_team_order_holds(self.created_daily_order_holds()))

    def hold_err(self, key: str) -> DataFrame:
        name = "team_hold_err" if key == "team_id" else "shop_hold_err"
        return self._get(name, lambda: holds.hold_err(
            self.last_daily_holds(key), self.key_order_holds(key), key, self.sync_at))


def _tables(spark: SparkSession, source_dir: str) -> HoldTables:
    return HoldTables(Sources(spark, source_dir))


def order_created_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per eligible order at its creation time."""
    return _tables(spark, source_dir).order_created_log()


def order_completed_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per eligible order with a closing event, at its first closing time."""
    return _tables(spark, source_dir).order_completed_log()


def team_created_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue created per team and day."""
    return _tables(spark, source_dir).created_log("team_id")


def shop_created_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue created per shop and day."""
    return _tables(spark, source_dir).created_log("shop_id")


def team_completed_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue closed per team, on the day of first closing."""
    return _tables(spark, source_dir).completed_log("team_id")


def shop_completed_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue closed per shop, on the day of first closing."""
    return _tables(spark, source_dir).completed_log("shop_id")


def team_order_holds_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Created and closed flows per team and day."""
    return _tables(spark, source_dir).holds_log("team_id")


def shop_order_holds_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Created and closed flows per shop and day."""
    return _tables(spark, source_dir).holds_log("shop_id")


def daily_team_holds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running order backlog per team and day."""
    return _tables(spark, source_dir).daily_holds("team_id")


def daily_shop_holds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running order backlog per shop and day."""
    return _tables(spark, source_dir).daily_holds("shop_id")


def last_daily_team_holds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's backlog on its latest day."""
    return _tables(spark, source_dir).last_daily_holds("team_id")


def last_daily_shop_holds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shop's backlog on its latest day."""
    return _tables(spark, source_dir).last_daily_holds("shop_id")


def created_daily_order_holds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open eligible orders by creation day, team, shop and creator."""
    return _tables(spark, source_dir).created_daily_order_holds()


def created_team_order_holds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open eligible orders and revenue per team."""
    return _tables(spark, source_dir).key_order_holds("team_id")


def created_shop_order_holds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open eligible orders and revenue per shop."""
    return _tables(spark, source_dir).key_order_holds("shop_id")


def daily_team_order_holds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open eligible orders and revenue per team and creation day."""
    return _tables(spark, source_dir).daily_team_order_holds()


def team_hold_err(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team backlog on its latest day minus its orders open now."""
    return _tables(spark, source_dir).hold_err("team_id")


def shop_hold_err(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop backlog on its latest day minus its orders open now."""
    return _tables(spark, source_dir).hold_err("shop_id")


def prepared_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status events per event day, team, shop and creator."""
    src = Sources(spark, source_dir)
    return holds.prepared_daily(src.shop_orders, src.order_status_log)


def reverse_team_holds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event-day flows per team with the backlog accumulated from the newest day."""
    return holds.reverse_holds(prepared_daily(spark, source_dir), "team_id")


def reverse_shop_holds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event-day flows per shop with the backlog amount accumulated from the newest day."""
    return holds.reverse_holds(prepared_daily(spark, source_dir), "shop_id")


def team_hold_report(spark: SparkSession, source_dir: str, team_id: int = settings.REPORT_TEAM) -> DataFrame:
    """One team's daily backlog with rupiah amounts."""
    return holds.team_hold_report(_tables(spark, source_dir).daily_holds("team_id"), team_id)


def problem_order_holds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible orders in problem status per team."""
    return holds.problem_order_holds(Sources(spark, source_dir).shop_orders)


def order_status_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose status disagrees with their latest logged event."""
    src = Sources(spark, source_dir)
    return holds.order_status_drift(src.shop_orders, src.order_status_log)


def order_status_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often orders move from one status to the next, and how long they stay before."""
    src = Sources(spark, source_dir)
    return holds.order_status_flow(src.shop_orders, src.order_status_log)


def top_shops_by_hold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty shops with most revenue on hold on their latest day."""
    return holds.top_shops_by_hold(_tables(spark, source_dir).last_daily_holds("shop_id"))


def approx_daily_active_creators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct order creators per team and creation day."""
    return approx.approx_daily_active_creators(Sources(spark, source_dir).shop_orders)


def approx_close_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate close-latency quantiles per team."""
    src = Sources(spark, source_dir)
    return approx.approx_close_latency_quantiles(src.shop_orders, src.order_status_log)


# --- published hold tables ------------------------------------------------------------

# Every hold table, in dependency order.
HOLD_TABLES = (
    ("order_created_log", lambda t: t.order_created_log()),
    ("order_completed_log", lambda t: t.order_completed_log()),
    ("team_created_log", lambda t: t.created_log("team_id")),
    ("shop_created_log", lambda t: t.created_log("shop_id")),
    ("team_completed_log", lambda t: t.completed_log("team_id")),
    ("shop_completed_log", lambda t: t.completed_log("shop_id")),
    ("team_order_holds_log", lambda t: t.holds_log("team_id")),
    ("shop_order_holds_log", lambda t: t.holds_log("shop_id")),
    ("daily_team_holds", lambda t: t.daily_holds("team_id")),
    ("daily_shop_holds", lambda t: t.daily_holds("shop_id")),
    ("last_daily_team_holds", lambda t: t.last_daily_holds("team_id")),
    ("last_daily_shop_holds", lambda t: t.last_daily_holds("shop_id")),
    ("created_daily_order_holds", lambda t: t.created_daily_order_holds()),
    ("daily_team_order_holds", lambda t: t.daily_team_order_holds()),
    ("created_team_order_holds", lambda t: t.key_order_holds("team_id")),
    ("created_shop_order_holds", lambda t: t.key_order_holds("shop_id")),
    ("team_hold_err", lambda t: t.hold_err("team_id")),
    ("shop_hold_err", lambda t: t.hold_err("shop_id")),
)

# The tables of the nightly hold batch.
PUBLISHED_TABLES = tuple(name for name, _ in HOLD_TABLES if name != "daily_team_order_holds")

# The team-side tables written by the team report job.
TEAM_TABLES = (
    "order_created_log", "order_completed_log", "team_created_log", "team_completed_log",
    "team_order_holds_log", "daily_team_holds", "last_daily_team_holds", "created_daily_order_holds",
    "daily_team_order_holds", "created_team_order_holds", "team_hold_err",
)


def publish_hold_tables(spark: SparkSession, source_dir: str, target: str,
                        names: tuple[str, ...] = PUBLISHED_TABLES, sync_at=None,
                        tables: HoldTables | None = None) -> tuple[DataFrame, HoldTables]:
    """Build and publish hold tables under ``target``; later tables read earlier files."""
    publish.refuse_source_namespace(target, source_dir)
    sync_at = sync_at or datetime.now(timezone.utc)
    tables = tables or HoldTables(
        Sources(spark, source_dir).snapshot("shop_orders", "order_status_log"), sync_at=sync_at)
    chosen = [(n, f) for n, f in HOLD_TABLES if n in names]

    def reuse(name: str, written: DataFrame) -> None:
        tables._built[name] = written

    counts = publish.publish_tables(spark, [(n, (lambda f=f: f(tables))) for n, f in chosen], target,
                                    source_dir, sync_at, on_written=reuse)
    return counts, tables


def publish_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the 17 hold tables in a new folder of the shared checkpoint root."""
    counts, _ = publish_hold_tables(spark, source_dir, run_folder(spark, "hold_tables"))
    return counts


def order_holds_batch(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Nightly batch: publish every hold table, return the team and shop reconciliations."""
    target = target or run_folder(spark, "hold_tables")
    _, tables = publish_hold_tables(spark, source_dir, target)
    team = tables.hold_err("team_id").select(
        F.lit("team").alias("grain"), F.col("team_id").alias("key_id"), "hold_count_err",
        "hold_amount_err", "sync_at")
    shop = tables.hold_err("shop_id").select(
        F.lit("shop").alias("grain"), F.col("shop_id").alias("key_id"), "hold_count_err",
        "hold_amount_err", "sync_at")
    return team.unionByName(shop)


def team_holds_report_job(spark: SparkSession, source_dir: str, team_id: int = settings.REPORT_TEAM,
                          target: str | None = None) -> DataFrame:
    """Write the team-side hold tables, then report one team's backlog and open orders."""
    target = target or run_folder(spark, "team_hold_tables")
    _, tables = publish_hold_tables(spark, source_dir, target, names=TEAM_TABLES)
    return holds.team_holds_report(tables.daily_holds("team_id"), tables.daily_team_order_holds(), team_id)
