"""Questions answered on the accounting cube.

Every report follows the same plan: distinct postings are summed per the
finest key the report needs (the only fact-sized shuffle), then the small
cells meet dimension tables and are rolled up into levels.  Measures:
``credit`` sums ``amtacctcr``, ``debit`` sums ``amtacctdr``, ``balance`` is
credit minus debit and ``open_balance`` blanks an exact zero balance.
Missing partner keys count as the placeholder partner 100; other missing or
unknown keys count only where their hierarchy is not grouped (in All).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import accounting_day
from ledgerloom.functions.labels import document_label, id_text, member_label
from ledgerloom.operators.cube import (
    DIFF, SUM, WIDE, cells, cross_totals, dense_grid, grouping_id_of,
    level_subtotals, pivot_table, reaggregate, with_empty_member, with_measures,
)
from ledgerloom.operators.facts import PLACEHOLDER_ID, posted_statuses
from ledgerloom.operators.trees import subtree_totals
from ledgerloom.plans.fact_source import enriched, postings
from ledgerloom.plans.hierarchies import Tree, account_tree, cost_centre_tree
from ledgerloom.sources.tables import ErpTables, erp_job

AMOUNTS = ["amtacctcr", "amtacctdr"]


def _partner_key():
    return F.coalesce(F.col("c_bpartner_id"), F.lit(PLACEHOLDER_ID).cast("bigint"))


def partner_dimension_frame(tables: ErpTables) -> DataFrame:
    return tables.c_bpartner.select(
        "c_bpartner_id", "c_bp_group_id", F.col("group_name").alias("group_label"),
        member_label(F.col("name"), "_", F.col("value")).alias("partner_label"))


def period_dimension_frame(tables: ErpTables) -> DataFrame:
    periods = tables.c_period
    order = Window.partitionBy("c_year_id").orderBy(F.col("startdate").asc_nulls_last(), "c_period_id")
    return periods.select("c_period_id", "c_year_id", "fiscalyear", "name", "startdate",
                          F.row_number().over(order).alias("position"))


# --- level hierarchies ----------------------------------------------------------------

@erp_job
def partner_group_subtotals(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Credit, debit, balance per partner, per partner group and in total."""
    facts = postings(tables, ["c_bpartner_id", *AMOUNTS], store_root=store_root)
    per_partner = cells(facts, [_partner_key().alias("fact_partner")])
    dim = partner_dimension_frame(tables)
    joined = per_partner.join(dim, per_partner["fact_partner"] == dim["c_bpartner_id"], "left")
    out = level_subtotals(joined, [("group", "c_bp_group_id"), ("partner", "c_bpartner_id")],
                          labels={"group": F.col("group_label"), "partner": F.col("partner_label"), "all": F.lit("All")})
    return with_measures(out).select("level", "c_bp_group_id", "c_bpartner_id", "label",
                                     "credit", "debit", "balance")


@erp_job
def product_category_subtotals(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Credit, debit, balance per product, per product category and in total."""
    facts = postings(tables, ["m_product_id", *AMOUNTS], store_root=store_root)
    per_product = cells(facts, [F.col("m_product_id").alias("fact_product")])
    dim = tables.m_product.select("m_product_id", "m_product_category_id", "category_name",
                                  member_label(F.col("value"), " ", F.col("name")).alias("product_label"))
    joined = per_product.join(dim, per_product["fact_product"] == dim["m_product_id"], "left")
    out = level_subtotals(joined, [("category", "m_product_category_id"), ("product", "m_product_id")],
                          labels={"category": F.col("category_name"), "product": F.col("product_label"),
                                  "all": F.lit("All")})
    return with_measures(out).select("level", "m_product_category_id", "m_product_id", "label",
                                     "credit", "debit", "balance")


@erp_job
def fiscal_period_subtotals(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Credit, debit, balance per fiscal period, per fiscal year and in total."""
    facts = postings(tables, ["c_period_id", *AMOUNTS], store_root=store_root)
    per_period = cells(facts, [F.col("c_period_id").alias("fact_period")])
    dim = period_dimension_frame(tables)
    joined = per_period.join(dim, per_period["fact_period"] == dim["c_period_id"], "left")
    out = level_subtotals(joined, [("year", "c_year_id"), ("period", "c_period_id")],
                          labels={"year": F.col("fiscalyear"), "period": F.col("name"), "all": F.lit("All")},
                          carry=["position"])
    out = out.withColumn("position", F.when(F.col("level") == "period", F.col("position")))
    return with_measures(out).select("level", "c_year_id", "c_period_id", "label",
                                     F.col("position").cast("int").alias("position"),
                                     "credit", "debit", "balance")


@erp_job
def calendar_subtotals(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Credit, debit, balance per accounting day, month, year and in total."""
    facts = postings(tables, ["dateacct", *AMOUNTS], store_root=store_root)
    per_day = cells(facts, [accounting_day("dateacct").alias("d")])
    dated = per_day.select(F.year("d").alias("year"), F.month("d").alias("month"),
                           F.dayofmonth("d").alias("day"), "credit", "debit", "postings")
    out = level_subtotals(dated, [("year", "year"), ("month", "month"), ("day", "day")], labels={})
    return with_measures(out).select("level", "year", "month", "day", "credit", "debit", "balance")


@erp_job
def iso_week_totals(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Credit, debit, balance per calendar year and ISO week (weeks under calendar years)."""
    facts = postings(tables, ["dateacct", *AMOUNTS], store_root=store_root)
    per_day = cells(facts, [accounting_day("dateacct").alias("d")])
    out = per_day.groupBy(F.year("d").alias("year"), F.weekofyear("d").alias("week")).agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.sum("credit").alias("credit"), F.sum("debit").alias("debit"))
    return with_measures(out).select("year", "week", "days", "credit", "debit", "balance")


@erp_job
def cross_totals_period_partner_group(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Totals for fiscal level (all, year, period) crossed with partner level (all, group)."""
    facts = postings(tables, ["c_period_id", "c_bpartner_id", *AMOUNTS], store_root=store_root)
    per_cell = cells(facts, [F.col("c_period_id").alias("fact_period"), _partner_key().alias("fact_partner")])
    periods = tables.c_period.select("c_period_id", "c_year_id")
    partners = tables.c_bpartner.select(F.col("c_bpartner_id").alias("_bp"), "c_bp_group_id")
    joined = (per_cell.join(periods, per_cell["fact_period"] == periods["c_period_id"], "left")
              .join(partners, per_cell["fact_partner"] == partners["_bp"], "left"))
    keys = ["c_year_id", "c_period_id", "c_bp_group_id"]
    period_sets = {"all": [], "year": ["c_year_id"], "period": ["c_year_id", "c_period_id"]}
    partner_sets = {"all": [], "group": ["c_bp_group_id"]}
    sets, names = [], {}
    for pl, pk in period_sets.items():
        for bl, bk in partner_sets.items():
            sets.append(pk + bk)
            names[grouping_id_of(pk + bk, keys)] = (pl, bl)
    rolled = cross_totals(with_empty_member(joined), sets, keys)
    period_level = F.lit(None).cast("string")
    partner_level = F.lit(None).cast("string")
    for gid, (pl, bl) in names.items():
        period_level = F.when(F.col("_gid") == gid, F.lit(pl)).otherwise(period_level)
        partner_level = F.when(F.col("_gid") == gid, F.lit(bl)).otherwise(partner_level)
    out = rolled.withColumn("period_level", period_level).withColumn("partner_level", partner_level)
    # Unknown members (and the empty member that keeps the all-by-all row) drop out where grouped.
    out = out.where(((F.col("period_level") == "all") | F.col("c_year_id").isNotNull())
                    & ((F.col("partner_level") == "all") | F.col("c_bp_group_id").isNotNull())).drop("_gid")
    return with_measures(out).select("period_level", "partner_level", *keys, "credit", "debit", "balance")


# --- pivots and dense cells -------------------------------------------------------------

@erp_job
def pivot_account_by_month(tables: ErpTables, store_root: str | None = None, year: int = 2025) -> DataFrame:
    """Balance per posting account with the months of one year as columns."""
    facts = postings(tables, ["account_id", "dateacct", *AMOUNTS], store_root=store_root,
                     days=(dt.date(year, 1, 1), dt.date(year + 1, 1, 1)))
    per_month = cells(facts, ["account_id", F.month("dateacct").alias("month")], count=False)
    names = [f"m{m:02d}" for m in range(1, 13)]
    pivoted = pivot_table(per_month, ["account_id"], "month", list(range(1, 13)),
                          F.col("credit") - F.col("debit"), names, total="total")
    accounts = tables.c_elementvalue.select(F.col("c_elementvalue_id").alias("_acct"),
                                            member_label(F.col("value"), " ", F.col("name")).alias("label"))
    out = pivoted.join(accounts, pivoted["account_id"] == accounts["_acct"], "left")
    return out.select("account_id", "label", *[F.col(n).cast(DIFF).alias(n) for n in names + ["total"]])


@erp_job
def dense_cells_category_year(tables: ErpTables, store_root: str | None = None, non_empty: bool = False) -> DataFrame:
    """Every product category crossed with every posting year; NULL measures where empty."""
    facts = postings(tables, ["m_product_id", "dateacct", *AMOUNTS], store_root=store_root)
    per_cell = cells(facts, ["m_product_id", F.year("dateacct").alias("year")])
    products = tables.m_product.select(F.col("m_product_id").alias("_p"), "m_product_category_id")
    per_category = reaggregate(per_cell.join(products, per_cell["m_product_id"] == products["_p"]),
                               ["m_product_category_id", "year"])
    categories = tables.m_product.select("m_product_category_id").distinct()
    grid = dense_grid(categories, per_cell.select("year"), "year")
    out = grid.join(per_category, ["m_product_category_id", "year"], "left")
    out = out.withColumn("postings", F.coalesce(F.col("postings"), F.lit(0)).cast("bigint"))
    if non_empty:
        out = out.where(F.col("postings") > 0)
    return with_measures(out).select("m_product_category_id", F.col("year").cast("int").alias("year"),
                                     "postings", "credit", "debit", "balance")


@erp_job
def unknown_product_totals(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Totals per product plus one explicit unknown member, adding up to the grand total."""
    facts = postings(tables, ["m_product_id", *AMOUNTS], store_root=store_root)
    per_product = cells(facts, ["m_product_id"])
    known = tables.m_product.select(F.col("m_product_id").alias("_p"), F.lit(True).alias("_known"))
    joined = per_product.join(known, per_product["m_product_id"] == known["_p"], "left")
    is_unknown = F.col("_known").isNull()
    out = reaggregate(joined, [F.when(~is_unknown, F.col("m_product_id")).alias("m_product_id"),
                               is_unknown.alias("is_unknown")])
    return with_measures(out).select("m_product_id", "is_unknown", F.col("postings").cast("bigint"),
                                     "credit", "debit", "balance")


# --- open items and slices ----------------------------------------------------------------

@erp_job
def open_items_by_invoice(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Balance per invoice over enriched facts, blank where exactly zero."""
    facts = enriched(tables, ["c_invoice_id", *AMOUNTS], store_root)
    per_invoice = cells(facts, ["c_invoice_id"], count=False)
    invoices = tables.c_invoice.select(F.col("c_invoice_id").alias("_i"),
                                       document_label(F.col("documentno"), F.col("dateacct")).alias("label"))
    out = per_invoice.join(invoices, per_invoice["c_invoice_id"] == invoices["_i"])
    return with_measures(out, open_balance=True).select("c_invoice_id", "label", "credit", "debit",
                                                        "balance", "open_balance")


@erp_job
def open_items_by_partner(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Partners whose postings do not net to zero."""
    facts = postings(tables, ["c_bpartner_id", *AMOUNTS], store_root=store_root)
    per_partner = cells(facts, [_partner_key().alias("c_bpartner_id")], count=False)
    partners = tables.c_bpartner.select(F.col("c_bpartner_id").alias("_bp"),
                                        member_label(F.col("name"), "_", F.col("value")).alias("label"))
    out = with_measures(per_partner.join(partners, per_partner["c_bpartner_id"] == partners["_bp"]),
                        open_balance=True)
    return out.where(F.col("open_balance").isNotNull()).select("c_bpartner_id", "label", "credit", "debit",
                                                               "open_balance")


@erp_job
def slice_account_subtree_by_fiscal_year(tables: ErpTables, store_root: str | None = None, account_value: str = "1",
                                         chart_id: int = 1000021, tree: Tree | None = None) -> DataFrame:
    """Facts on one account subtree, totalled per fiscal year."""
    tree = tree or account_tree(tables)
    roots = tree.nodes.where((F.col("value") == account_value) & (F.col("c_element_id") == chart_id)).select(
        F.col("node_id").alias("_root"))
    members = (tree.closure.join(roots, tree.closure["ancestor_id"] == roots["_root"], "left_semi")
               .select(F.col("node_id").alias("_member")).distinct())
    facts = postings(tables, ["account_id", "c_period_id", *AMOUNTS], store_root=store_root)
    per_cell = cells(facts, ["account_id", "c_period_id"], count=False)
    sliced = per_cell.join(members, per_cell["account_id"] == members["_member"], "left_semi")
    periods = tables.c_period.select(F.col("c_period_id").alias("_per"), "c_year_id", "fiscalyear")
    out = reaggregate(sliced.join(periods, sliced["c_period_id"] == periods["_per"]),
                      ["c_year_id", "fiscalyear"], count=False)
    return with_measures(out, WIDE, WIDE).select("c_year_id", "fiscalyear", "credit", "debit", "balance")


# --- one-level members over enriched or raw facts -----------------------------------------

@erp_job
def document_type_totals(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Posting count, distinct documents and measures per document type."""
    facts = postings(tables, ["ad_table_id", "record_id", *AMOUNTS], store_root=store_root)
    per_doc = cells(facts, ["ad_table_id", "record_id"])
    out = per_doc.groupBy("ad_table_id").agg(F.sum("postings").alias("postings"),
                                             F.count(F.lit(1)).alias("documents"),
                                             F.sum("credit").alias("credit"), F.sum("debit").alias("debit"))
    return with_measures(out).select("ad_table_id", F.col("postings").cast("bigint"),
                                     F.col("documents").cast("bigint"), "credit", "debit", "balance")


@erp_job
def status_totals(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Measures per posted document status, keyed by the enriched status key."""
    facts = enriched(tables, ["status_key", *AMOUNTS], store_root)
    per_status = cells(facts, ["status_key"], count=False)
    statuses = posted_statuses(tables.ad_ref_list)
    out = per_status.join(statuses, "status_key")
    return with_measures(out).select(F.col("status_key").alias("ad_ref_list_id"),
                                     F.col("status_value").alias("value"), F.col("status_name").alias("label"),
                                     "credit", "debit", "balance")


@erp_job
def allocation_totals(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Measures per allocation line and per allocation header (two plain levels)."""
    facts = enriched(tables, ["c_allocationline_id", *AMOUNTS], store_root).where(
        F.col("c_allocationline_id").isNotNull())
    per_line = cells(facts, [F.col("c_allocationline_id").alias("_line")])
    lines = tables.c_allocationline.select("c_allocationline_id", "c_allocationhdr_id")
    joined = per_line.join(lines, per_line["_line"] == lines["c_allocationline_id"])
    levels = level_subtotals(joined, [("header", "c_allocationhdr_id"), ("line", "c_allocationline_id")],
                             labels={"header": id_text("c_allocationhdr_id"), "line": id_text("c_allocationline_id")},
                             include_all=False)
    return with_measures(levels).select("level", "c_allocationhdr_id", "c_allocationline_id", "label",
                                        "credit", "debit", "balance")


@erp_job
def bank_line_totals(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Measures per bank statement line and per statement."""
    facts = enriched(tables, ["c_bankstatementline_id", *AMOUNTS], store_root).where(
        F.col("c_bankstatementline_id").isNotNull())
    per_line = cells(facts, [F.col("c_bankstatementline_id").alias("_line")])
    lines = tables.c_bankstatementline.select("c_bankstatementline_id", "c_bankstatement_id", "line")
    joined = per_line.join(lines, per_line["_line"] == lines["c_bankstatementline_id"])
    levels = level_subtotals(joined, [("statement", "c_bankstatement_id"), ("line", "c_bankstatementline_id")],
                             labels={}, include_all=False, carry=["line"])
    levels = levels.withColumn("line", F.when(F.col("level") == "line", F.col("line")).cast("int"))
    return with_measures(levels).select("level", "c_bankstatement_id", "c_bankstatementline_id", "line",
                                        "credit", "debit", "balance")


@erp_job
def balance_by_account_partner_group_year(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Cells at a mix of levels: posting account x partner group x calendar year."""
    facts = postings(tables, ["account_id", "c_bpartner_id", "dateacct", *AMOUNTS], store_root=store_root)
    per_cell = cells(facts, ["account_id", _partner_key().alias("fact_partner"),
                             F.year("dateacct").alias("year")], count=False)
    partners = tables.c_bpartner.select(F.col("c_bpartner_id").alias("_bp"), "c_bp_group_id")
    out = reaggregate(per_cell.join(partners, per_cell["fact_partner"] == partners["_bp"]),
                      ["account_id", "c_bp_group_id", "year"], count=False)
    return with_measures(out, open_balance=True).select("account_id", "c_bp_group_id",
                                                        F.col("year").cast("int").alias("year"),
                                                        "credit", "debit", "balance", "open_balance")


@erp_job
def trial_balance_check(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Total debit and credit per accounting schema and calendar year, and their difference."""
    facts = postings(tables, ["c_acctschema_id", "dateacct", *AMOUNTS], store_root=store_root)
    out = cells(facts, ["c_acctschema_id", F.year("dateacct").alias("year")])
    return out.select("c_acctschema_id", F.col("year").cast("int").alias("year"),
                      F.col("postings").cast("bigint").alias("postings"),
                      F.col("debit").cast(SUM).alias("debit"), F.col("credit").cast(SUM).alias("credit"),
                      (F.col("debit") - F.col("credit")).cast(DIFF).alias("difference"))


# --- tree roll-ups -------------------------------------------------------------------------

@erp_job
def account_tree_balance_by_year(tables: ErpTables, store_root: str | None = None, tree: Tree | None = None) -> DataFrame:
    """Credit, debit, balance per calendar year at every account node, subtree included."""
    tree = tree or account_tree(tables)
    facts = postings(tables, ["account_id", "dateacct", *AMOUNTS], store_root=store_root)
    per_cell = cells(facts, ["account_id", F.year("dateacct").alias("year")], count=False)
    totals = subtree_totals(per_cell, tree.closure, "account_id", ["year"], ["credit", "debit"])
    out = totals.join(tree.nodes.select(F.col("node_id").alias("ancestor_id"), "label"), "ancestor_id")
    return with_measures(out, WIDE, WIDE, open_balance=True).select(
        F.col("ancestor_id").alias("account_id"), "label", F.col("year").cast("int").alias("year"),
        "credit", "debit", "balance", "open_balance")


@erp_job
def account_tree_by_fiscal_year_pivot(tables: ErpTables, store_root: str | None = None, years=range(2020, 2028),
                                      tree: Tree | None = None) -> DataFrame:
    """Account tree nodes as rows, fiscal years as columns, each cell the subtree's balance."""
    tree = tree or account_tree(tables)
    facts = postings(tables, ["account_id", "c_period_id", *AMOUNTS], store_root=store_root)
    per_cell = cells(facts, ["account_id", "c_period_id"], count=False)
    periods = tables.c_period.select(F.col("c_period_id").alias("_per"), "fiscalyear")
    per_year = reaggregate(per_cell.join(periods, per_cell["c_period_id"] == periods["_per"]),
                           ["account_id", "fiscalyear"], count=False)
    totals = subtree_totals(per_year, tree.closure, "account_id", ["fiscalyear"], ["credit", "debit"])
    names = [f"y{y}" for y in years]
    pivoted = pivot_table(totals, ["ancestor_id"], "fiscalyear", [str(y) for y in years],
                          F.col("credit") - F.col("debit"), names, total="total")
    out = pivoted.join(tree.nodes.select(F.col("node_id").alias("ancestor_id"), "label"), "ancestor_id")
    return out.select(F.col("ancestor_id").alias("account_id"), "label",
                      *[F.col(n).cast(WIDE).alias(n) for n in names + ["total"]])


@erp_job
def cost_centre_tree_balance(tables: ErpTables, store_root: str | None = None, tree: Tree | None = None) -> DataFrame:
    """Credit, debit, balance at every cost centre node, including all centres below it."""
    tree = tree or cost_centre_tree(tables)
    facts = postings(tables, ["c_activity_id", *AMOUNTS], store_root=store_root)
    per_centre = cells(facts.where(F.col("c_activity_id").isNotNull()), ["c_activity_id"], count=False)
    totals = subtree_totals(per_centre, tree.closure, "c_activity_id", [], ["credit", "debit"])
    out = totals.join(tree.nodes.select(F.col("node_id").alias("ancestor_id"), "label"), "ancestor_id")
    return with_measures(out, WIDE, WIDE).select(F.col("ancestor_id").alias("c_activity_id"), "label",
                                                 "credit", "debit", "balance")

