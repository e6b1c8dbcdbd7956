from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from kasbook.operators import statements
from kasbook.plans import cdc_jobs, ledger_jobs
from tests.support import scale_dir

ACCOUNTS = ("stock_pending", "stock_ready", "stock_lost", "stock_broken")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stock_values_equal_a_sum_in_plain_python(spark, folder):
    path = scale_dir(folder)
    sums = Counter()
    for sku in cdc_jobs.inventory_latest_state(spark, path).where("team_id IS NOT NULL").collect():
        for account in ACCOUNTS:
            pieces = sku[account] or 0
            sums[sku.team_id, account, "quantity"] += pieces
            sums[sku.team_id, account, "stock_value"] += pieces * (sku.price or 0)
            sums[sku.team_id, account, "unpriced_skus"] += bool(pieces and sku.price is None)
    for row in ledger_jobs.team_account(spark, path).where("team_id IS NOT NULL").collect():
        if row.account in ACCOUNTS:
            sums[row.team_id, row.account, "ledger_value"] += row.debit - row.credit
    teams = {team for team, _, _ in sums}
    found = ledger_jobs.stock_value_reconciliation(spark, path).collect()
    assert teams and {(r.team_id, r.account) for r in found} == {(t, a) for t in teams for a in ACCOUNTS}
    assert len(found) == 4 * len(teams)
    for r in found:
        for measure in ("quantity", "stock_value", "unpriced_skus", "ledger_value"):
            assert r[measure] == sums[r.team_id, r.account, measure]
        assert r.gap == r.stock_value - r.ledger_value


def test_unpriced_stock_and_teams_of_one_side(spark):
    latest = spark.createDataFrame(
        [(1, 7, None, 0, None, None), (1, 2, 3, None, 1, Decimal("2.50")), (None, 9, 9, 9, 9, Decimal(1))],
        "team_id int, stock_ready int, stock_pending int, stock_broken int, stock_lost int, price decimal(18,2)")
    books = spark.createDataFrame(
        [(2, "stock_ready", Decimal(3), Decimal(5)), (3, "cash", Decimal(1), Decimal(0))],
        "team_id bigint, account string, debit decimal(28,2), credit decimal(28,2)")
    found = {(r.team_id, r.account): tuple(r)[2:] for r in statements.stock_value_reconciliation(latest, books).collect()}
    assert len(found) == 8
    assert found[1, "stock_ready"] == (9, 5, 1, 0, 5) and found[1, "stock_broken"] == (0, 0, 0, 0, 0)
    assert found[2, "stock_ready"] == (0, 0, 0, -2, 2)


def test_late_entry_changes_its_own_and_later_months(spark):
    entry = lambda day, coa, debit, credit: (1, day, coa, Decimal(debit), Decimal(credit))
    table = lambda rows: spark.createDataFrame(
        rows, "team_id bigint, day date, coa int, debit decimal(18,2), credit decimal(18,2)")
    rows = [entry(date(2026, 1, 5), 10, 100, 0), entry(date(2026, 1, 5), 40, 0, 100),
            entry(date(2026, 4, 2), 50, 30, 0), entry(date(2026, 4, 2), 10, 0, 30), entry(date(2026, 6, 1), 10, 999, 0)]
    months = lambda rows: {r.month.month: r for r in statements.monthly_team_statements(table(rows), date(2026, 5, 31)).collect()}
    before, after = months(rows), months(rows + [entry(date(2026, 3, 9), None, 8, 0)])
    assert sorted(before) == [1, 2, 3, 4, 5]
    assert (before[2].revenue, before[2].assets, before[2].retained_profit) == (0, 100, 100)
    assert (before[4].profit, before[5].assets, before[5].retained_profit, before[5].difference) == (-30, 70, 70, 0)
    assert {m for m in before if before[m] != after[m]} == {3, 4, 5}
    assert after[5].other == after[5].difference == 8
