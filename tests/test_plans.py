"""Physical plans: filters reach the scans, no Python UDFs, no cartesian products."""

import contextlib
import io

import pytest

from kasbook.plans import cdc_jobs, holds_jobs, ledger_jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    holds_jobs.daily_team_holds, holds_jobs.team_hold_err, holds_jobs.prepared_daily,
    ledger_jobs.daily_team_to_team_account, ledger_jobs.shop_closing_balance, ledger_jobs.payable_diff,
    ledger_jobs.monthly_team_statements, ledger_jobs.stock_value_reconciliation, holds_jobs.order_status_flow,
    cdc_jobs.cdc_normalize, cdc_jobs.inventory_latest_state,
])
def test_plan_has_no_python_or_cartesian_steps(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_order_filters_reach_the_scan(spark, sf001):
    text = plan_text(holds_jobs.order_created_log(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert pushed and "EqualTo(is_partial," in pushed[0] and "EqualTo(is_order_fake," in pushed[0]
    assert "GreaterThan(created_at," in pushed[0]


def test_ledger_scan_reads_only_needed_columns(spark, sf001):
    df = ledger_jobs.daily_all_cash(spark, sf001)
    text = plan_text(df)
    assert "GreaterThan(created," in text
    assert "ReadSchema: struct<id:bigint,transaction_id:bigint,team_id:bigint,account_id:bigint," in text


@pytest.mark.parametrize("job", [ledger_jobs.payable_diff, ledger_jobs.receivable_diff])
def test_mirror_balances_need_one_journal_scan(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("journal_entries.parquet") == 1
