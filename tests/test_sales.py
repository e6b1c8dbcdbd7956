from datetime import date

import pytest
from pyspark.sql import functions as F

from kasbook.plans import sales_jobs
from tests.support import assert_same_rows, scale_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_sku_sales_match_reference_sql(spark, folder):
    path = scale_dir(folder)
    assert_same_rows(sales_jobs.daily_sku_sales(spark, path), sales_jobs.DAILY_SKU_SALES_SQL, path)


def test_both_border_days_are_included(spark, sf001):
    rows = sales_jobs.daily_sku_sales(spark, sf001)
    first, second = (r[0] for r in rows.select("day").distinct().orderBy("day").limit(2).collect())
    some = sales_jobs.daily_sku_sales(spark, sf001, first, second)
    assert isinstance(first, date) and {r[0] for r in some.select("day").distinct().collect()} == {first, second}


def test_a_task_holds_few_lines_of_a_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sales_jobs, "TASK_LINES", 500, raising=False)
    tables = {
        "lineitem": spark.range(6_000).selectExpr(
            "id DIV 2 AS l_orderkey", "IF(id % 3 = 0, 7, id) AS l_partkey", "IF(id % 5 = 0, NULL, 2.0D) AS l_quantity"),
        "orders": spark.range(3_000).selectExpr("id AS o_orderkey", "date_add(DATE'2024-01-01', CAST(id % 40 AS INT)) AS o_orderdate"),
        "part": spark.createDataFrame([(7, "seven")], "p_partkey bigint, p_name string")}
    for name, rows in tables.items():
        rows.toPandas().to_parquet(tmp_path / f"{name}.parquet")
    sales = sales_jobs.daily_sku_sales(spark, str(tmp_path))
    held = sales.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in held) < 1_000
    assert_same_rows(sales, sales_jobs.DAILY_SKU_SALES_SQL, str(tmp_path))
