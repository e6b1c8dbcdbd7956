"""Sales history of SKUs from order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasbook.functions.columns import conform
from kasbook.sources.tables import table_path

TASK_LINES = 500_000  # order lines that a task holds, whatever the size of the table
DAILY_SKU_SALES = "sku_id bigint, sku_name string, day date, order_count bigint, item_count double"

DAILY_SKU_SALES_SQL = """SELECT l_partkey AS sku_id, any_value(p_name) AS sku_name, CAST(o_orderdate AS DATE) AS day,
       count(DISTINCT l_orderkey) AS order_count, CAST(sum(coalesce(l_quantity, 0)) AS DOUBLE) AS item_count
FROM lineitem JOIN orders ON o_orderkey = l_orderkey LEFT JOIN part ON p_partkey = l_partkey
WHERE l_partkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY l_partkey, CAST(o_orderdate AS DATE)"""


def daily_sku_sales(spark: SparkSession, source_dir: str, from_day: date | None = None,
                    to_day: date | None = None) -> DataFrame:
    """Orders and items per SKU and day, both days included; unknown SKUs have no name.

    Lines meet their order and are summed per order and SKU there, and then per SKU and day,
    so a SKU that many orders hold is spread by order and by day.  The number of tasks
    follows the number of lines, so that the memory of a task does not grow with the table.
    """
    table = lambda name: spark.read.parquet(table_path(source_dir, name))
    orders = table("orders").select("o_orderkey", F.to_date("o_orderdate").alias("day")).where("day IS NOT NULL")
    if from_day is not None:
        orders = orders.where(F.col("day") >= F.lit(from_day))
    if to_day is not None:
        orders = orders.where(F.col("day") <= F.lit(to_day))
    tasks = table("lineitem").count() // TASK_LINES + 1
    lines = table("lineitem").where("l_partkey IS NOT NULL").select(
        "l_orderkey", F.col("l_partkey").alias("sku_id"), F.coalesce("l_quantity", F.lit(0)).alias("quantity"))
    # Orders are too many to send to every task, even where their compressed files are small.
    sold = lines.repartition(tasks, "l_orderkey").join(
        orders.repartition(tasks, "o_orderkey").hint("merge"), F.col("l_orderkey") == F.col("o_orderkey"))
    per_order = sold.groupBy("l_orderkey", "sku_id", "day").agg(F.sum("quantity").alias("items"))
    daily = per_order.repartition(tasks, "sku_id", "day").groupBy("sku_id", "day").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("items").alias("item_count"))
    names = table("part").select(F.col("p_partkey").alias("sku_id"), F.col("p_name").alias("sku_name"))
    return conform(daily.join(names, "sku_id", "left"), DAILY_SKU_SALES)
