"""The declarative cube reproduces the dedicated reports at any mix of levels."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import cube_reports as cr
from ledgerloom.plans.cube import ledger_cube
from ledgerloom.sources.tables import ErpTables


@pytest.fixture(scope="module")
def cube(spark, sf001):
    return ledger_cube(ErpTables(spark, sf001))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tree_cells_equal_the_account_tree_report(spark, sf001, cube):
    got = cube.cells({"account": "node", "date": "year"})
    want = cr.account_tree_balance_by_year(spark, sf001)
    assert _rows(got, ["account_node", "date_year", "credit", "debit"]) == \
        _rows(want, ["account_id", "year", "credit", "debit"])


def test_partner_subtotals_equal_the_partner_report(spark, sf001, cube):
    got = cube.subtotals("partner")
    want = cr.partner_group_subtotals(spark, sf001)
    assert _rows(got, ["partner_level", "partner_group", "partner_partner", "credit", "debit"]) == \
        _rows(want, ["level", "c_bp_group_id", "c_bpartner_id", "credit", "debit"])


def test_cross_equals_the_cross_totals_report(spark, sf001, cube):
    got = cube.cross({"period": ["all", "year", "period"], "partner": ["all", "group"]})
    want = cr.cross_totals_period_partner_group(spark, sf001)
    assert _rows(got, ["period_level", "partner_level", "period_year", "period_period", "partner_group", "balance"]) == \
        _rows(want, ["period_level", "partner_level", "c_year_id", "c_period_id", "c_bp_group_id", "balance"])


def test_slice_equals_the_subtree_report(spark, sf001, cube):
    root = ErpTables(spark, sf001).c_elementvalue.where(
        (F.col("value") == "1") & (F.col("c_element_id") == 1000021)).first()["c_elementvalue_id"]
    got = cube.slice("account", "node", [root]).cells({"period": "year"})
    want = cr.slice_account_subtree_by_fiscal_year(spark, sf001)
    assert _rows(got, ["period_year", "credit", "debit"]) == _rows(want, ["c_year_id", "credit", "debit"])


def test_pivot_cells_match_plain_cells(cube):
    years = [2021, 2022, 2023, 2024, 2025, 2026]
    piv = {r["product_category"]: r for r in cube.pivot({"product": "category"}, ("date", "year"), years).collect()}
    for r in cube.cells({"product": "category", "date": "year"}).collect():
        assert piv[r["product_category"]][f"date_{r['date_year']}"] == r["balance"]
    assert all(row["total"] == sum((row[f"date_{y}"] or Decimal(0)) for y in years) for row in piv.values())


def test_tree_subtotals_count_each_fact_once_in_all(cube):
    rows = cube.subtotals("cost_centre").collect()
    total = [r for r in rows if r["cost_centre_level"] == "all"][0]
    facts = cube.facts.agg(F.sum("amtacctcr").alias("c")).first()["c"]
    assert total["credit"] == facts
    with pytest.raises(ValueError):
        cube.cross({"cost_centre": ["all", "node"]})


def test_dense_cells_equal_the_dense_report(spark, sf001, cube):
    got = cube.dense(("product", "category"), ("date", "year"))
    want = cr.dense_cells_category_year(spark, sf001)
    assert _rows(got, ["product_category", "date_year", "postings", "balance"]) == \
        _rows(want, ["m_product_category_id", "year", "postings", "balance"])


def test_command_line_lists_and_runs_jobs(spark, tiny, tmp_path, capsys):
    from ledgerloom.__main__ import main
    assert main(["--list"]) == 0
    assert "partner_group_subtotals" in capsys.readouterr().out.split()
    out = str(tmp_path / "out")
    assert main(["trial_balance_check", tiny, out, "--format", "json"]) == 0
    assert spark.read.json(out).count() > 0
