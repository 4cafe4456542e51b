"""Each report equals its reference statement evaluated by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from ledgerloom.plans import account_sheets as sheets
from ledgerloom.plans import accounting_facts as af
from ledgerloom.plans import checkup_reports as ck
from ledgerloom.plans import cube_reports as cr
from ledgerloom.plans import dimension_tables as dims
from ledgerloom.plans.sql import reference_sql
from tests.oracle import assert_same, duck

JOBS = {
    "partner_group_subtotals": cr.partner_group_subtotals,
    "product_category_subtotals": cr.product_category_subtotals,
    "fiscal_period_subtotals": cr.fiscal_period_subtotals,
    "calendar_subtotals": cr.calendar_subtotals,
    "iso_week_totals": cr.iso_week_totals,
    "cross_totals_period_partner_group": cr.cross_totals_period_partner_group,
    "pivot_account_by_month": cr.pivot_account_by_month,
    "dense_cells_category_year": cr.dense_cells_category_year,
    "unknown_product_totals": cr.unknown_product_totals,
    "open_items_by_invoice": cr.open_items_by_invoice,
    "open_items_by_partner": cr.open_items_by_partner,
    "slice_account_subtree_by_fiscal_year": cr.slice_account_subtree_by_fiscal_year,
    "document_type_totals": cr.document_type_totals,
    "status_totals": cr.status_totals,
    "allocation_totals": cr.allocation_totals,
    "bank_line_totals": cr.bank_line_totals,
    "balance_by_account_partner_group_year": cr.balance_by_account_partner_group_year,
    "trial_balance_check": cr.trial_balance_check,
    "account_tree_balance_by_year": cr.account_tree_balance_by_year,
    "account_tree_by_fiscal_year_pivot": cr.account_tree_by_fiscal_year_pivot,
    "cost_centre_tree_balance": cr.cost_centre_tree_balance,
    "account_closure": dims.account_closure,
    "account_members_ordered": dims.account_members_ordered,
    "cost_centre_dimension": dims.cost_centre_dimension,
    "partner_dimension": dims.partner_dimension,
    "product_dimension": dims.product_dimension,
    "period_dimension": dims.period_dimension,
    "invoice_dimension": dims.invoice_dimension,
    "status_dimension": dims.status_dimension,
    "allocation_dimension": dims.allocation_dimension,
    "bank_line_dimension": dims.bank_line_dimension,
    "build_date_dimension": af.build_date_dimension,
    "accounting_facts": af.accounting_facts_job,
    "account_statement": sheets.account_statement,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_reference_sql(spark, sf001, con, name):
    assert_same(JOBS[name](spark, sf001), con, reference_sql(name))


@pytest.mark.parametrize("name", ["partner_group_subtotals", "account_tree_balance_by_year",
                                  "cross_totals_period_partner_group", "accounting_facts",
                                  "dense_cells_category_year", "cost_centre_dimension", "account_statement"])
def test_report_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), duck(odd), reference_sql(name))




CHECKUP_JOBS = {
    "checkup_goods_by_record": ck.checkup_goods_by_record,
    "checkup_goods_display": ck.checkup_goods_display,
    "checkup_goods_by_partner_day": ck.checkup_goods_by_partner_day,
    "checkup_goods_by_partner_day_warehouse": ck.checkup_goods_by_partner_day_warehouse,
    "checkup_goods_consecutive_runs": ck.checkup_goods_consecutive_runs,
    "checkup_packaging_by_record": ck.checkup_packaging_by_record,
    "checkup_packaging_by_partner_day": ck.checkup_packaging_by_partner_day,
    "checkup_line_counts": ck.checkup_line_counts,
    "checkup_headers": ck.checkup_headers,
}
