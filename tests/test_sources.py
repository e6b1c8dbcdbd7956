"""Source tables from a folder and from a database stand-in that is made up for the tests."""

import pytest

from kasbook.plans import holds_jobs, journal_jobs, ledger_jobs
from kasbook.schemas import SOURCE_SCHEMAS
from kasbook.sources.tables import DatabaseTables, SchemaMismatch, Sources, source_scan
from tests.support import assert_same_rows, scale_dir


@pytest.fixture
def database(spark, sf001):
    """Reads relations by SQL text as a database would, one partition for each condition."""
    asked = []
    for table in SOURCE_SCHEMAS:
        spark.read.parquet(f"{sf001}/{table}.parquet").createOrReplaceTempView(table)

    def fetch(relation, conditions):
        asked.append((relation, conditions))
        parts = [spark.sql(f"SELECT * FROM {relation} WHERE {c}").coalesce(1) for c in conditions or ["true"]]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionAll(part)
        return rows

    yield DatabaseTables(fetch, partitions=5), asked
    for table in SOURCE_SCHEMAS:
        spark.catalog.dropTempView(table)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("table", ["shop_orders", "order_status_log", "journal_entries", "inventory_log"])
def test_scan_returns_every_stored_value(spark, table, folder):
    path = scale_dir(folder)
    assert assert_same_rows(source_scan(spark, path, table), f"SELECT * FROM {table}", path) > 0


def test_jobs_run_over_a_database(spark, sf001, database):
    tables, asked = database
    for job in (holds_jobs.daily_team_order_holds, ledger_jobs.monthly_team_statements, journal_jobs.source_scan):
        found, wanted = job(spark, tables), job(spark, sf001)
        assert found.schema == wanted.schema and wanted.count() > 0
        assert found.exceptAll(wanted).count() == 0 and wanted.exceptAll(found).count() == 0
    assert all(len(c) == 5 for relation, c in asked if relation == "journal_entries")


def test_ranges_hold_each_row_once(spark):
    """Also rows without a key, and rows outside the key range that was read first."""
    keys = [None, -9, 0, 1, 2, 3, 50, 51, 99, 100]
    spark.createDataFrame([(k, 1) for k in keys], "transaction_id bigint, shop_id bigint").createOrReplaceTempView("pairs")
    for low, high, partitions in ((0, 99, 4), (1, 3, 64), (7, 7, 3), (None, None, 4)):
        conditions = []

        def fetch(relation, asked):
            if relation.startswith("("):
                return spark.createDataFrame([(low, high)], "low bigint, high bigint")
            conditions.extend(asked or ["true"])
            return spark.table("pairs")

        DatabaseTables(fetch, partitions)("transaction_shops")
        found = [r[0] for c in conditions for r in spark.sql(f"SELECT transaction_id FROM pairs WHERE {c}").collect()]
        assert sorted(found, key=repr) == sorted(keys, key=repr)
    spark.catalog.dropTempView("pairs")


def test_foreign_schema_is_refused(spark):
    with pytest.raises(SchemaMismatch, match="missing column shop_id"):
        Sources(spark, lambda table: spark.range(3).withColumnRenamed("id", "transaction_id"))["transaction_shops"]
