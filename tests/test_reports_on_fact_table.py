"""Reports read from a maintained fact table equal the same reports derived from the ledger."""

from __future__ import annotations

import pytest

from ledgerloom.plans import cube_reports as cr
from ledgerloom.plans.accounting_facts import build_fact_table
from ledgerloom.plans.store import FactStore
from ledgerloom.session import new_work_dir
from ledgerloom.sources.tables import ErpTables
from tests.oracle import rows_of_spark

REPORTS = [cr.partner_group_subtotals, cr.calendar_subtotals, cr.cross_totals_period_partner_group,
           cr.pivot_account_by_month, cr.open_items_by_invoice, cr.status_totals, cr.allocation_totals,
           cr.bank_line_totals, cr.account_tree_balance_by_year, cr.cost_centre_tree_balance,
           cr.document_type_totals, cr.dense_cells_category_year]


@pytest.fixture(scope="module")
def store_root(spark, sf001):
    root = new_work_dir(spark, "reports-on-facts")
    build_fact_table(ErpTables(spark, sf001), FactStore(spark, root))
    return root


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_fact_table_gives_the_same_report(spark, sf001, store_root, report):
    assert rows_of_spark(report(spark, sf001, store_root=store_root)) == rows_of_spark(report(spark, sf001))


def test_date_slice_prunes_months(spark, sf001, store_root):
    df = cr.pivot_account_by_month(spark, sf001, store_root=store_root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(acct_month" in plan and "acct_month#" in plan
