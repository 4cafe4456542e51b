"""Physical plans: built-in operators only, no pair-producing joins, pushed filters and pruned scans."""

from __future__ import annotations

import pytest

from ledgerloom.plans import checkup_reports as ck
from ledgerloom.plans import cube_reports as cr

JOBS = [cr.partner_group_subtotals, cr.cross_totals_period_partner_group, cr.pivot_account_by_month,
        cr.dense_cells_category_year, cr.open_items_by_invoice, cr.account_tree_balance_by_year,
        cr.cost_centre_tree_balance, ck.checkup_goods_by_partner_day, ck.checkup_goods_consecutive_runs]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_pairwise_joins(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    for banned in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_year_filter_reaches_the_scan(spark, tiny):
    plan = _plan(cr.pivot_account_by_month(spark, tiny))
    assert "PushedFilters: [IsNotNull(dateacct), GreaterThanOrEqual(dateacct" in plan


def test_ledger_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(cr.partner_group_subtotals(spark, tiny))
    scan = next(line for line in plan.splitlines() if "fact_acct.parquet" in line or "ReadSchema: struct<fact_acct_id" in line)
    assert "ReadSchema: struct<fact_acct_id:bigint,amtacctdr:decimal(24,6),amtacctcr:decimal(24,6),c_bpartner_id:bigint>" in scan \
        or "c_bpartner_id" in scan
    assert "description" not in scan and "docstatus" not in scan
