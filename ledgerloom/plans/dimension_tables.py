"""Member tables of the cube's hierarchies, one row per member.

Each table carries the member key, the keys of its parent levels, a label and
the columns members sort by.  Labels are built with ``concat`` semantics: a
NULL part makes the label NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.labels import document_label, id_text, member_label
from ledgerloom.operators.facts import (
    DOCUMENT_TABLES, INVOICE, MOVEMENT, PAYMENT, PLACEHOLDER_ID, POSTED_STATUSES, SHIPMENT,
)
from ledgerloom.operators.trees import sibling_order_paths
from ledgerloom.plans.hierarchies import Tree, account_tree, cost_centre_tree
from ledgerloom.sources.tables import ErpTables, erp_job, ledger


@erp_job
def partner_dimension(tables: ErpTables) -> DataFrame:
    """Partner group, then partner; sorted by group code and partner code."""
    label = member_label(F.col("name"), "_", F.col("value"))
    return tables.c_bpartner.select(
        "c_bpartner_id", "c_bp_group_id", F.col("group_name").alias("group_label"),
        F.col("group_value").alias("group_order"), label.alias("partner_label"),
        F.col("value").alias("partner_order"), label.alias("label"))


@erp_job
def product_dimension(tables: ErpTables) -> DataFrame:
    """Product category, then product (code, space, name); members sort by key."""
    return tables.m_product.select(
        "m_product_id", "m_product_category_id", F.col("category_name").alias("category_label"),
        member_label(F.col("value"), " ", F.col("name")).alias("product_label"))


@erp_job
def period_dimension(tables: ErpTables) -> DataFrame:
    """Fiscal year, then period; periods numbered by start date (adjustment after December)."""
    order = Window.partitionBy("c_year_id").orderBy(F.col("startdate").asc_nulls_last(), "c_period_id")
    return tables.c_period.select(
        "c_period_id", "c_year_id", F.col("fiscalyear").alias("year_label"), F.col("name").alias("period_label"),
        F.to_date("startdate").alias("startdate"), F.row_number().over(order).cast("int").alias("position"))


@erp_job
def invoice_dimension(tables: ErpTables) -> DataFrame:
    """Invoices labelled ``documentno (dd.MM.yyyy)``, sorted by document number."""
    return tables.c_invoice.select("c_invoice_id", document_label(F.col("documentno"), F.col("dateacct")).alias("label"),
                                   F.col("documentno").alias("sort_key"))


@erp_job
def status_dimension(tables: ErpTables) -> DataFrame:
    """Posted document statuses of the status list, numbered by code."""
    entries = tables.ad_ref_list.where((F.col("ad_reference_id") == 131) & F.col("value").isin(*POSTED_STATUSES))
    return entries.select("ad_ref_list_id", "value", F.col("name").alias("label"),
                          F.row_number().over(Window.orderBy("value", "ad_ref_list_id")).cast("int").alias("position"))


@erp_job
def allocation_dimension(tables: ErpTables) -> DataFrame:
    """Allocation header, then allocation line, both labelled by id."""
    return tables.c_allocationline.select("c_allocationline_id", "c_allocationhdr_id",
                                          id_text("c_allocationhdr_id").alias("header_label"),
                                          id_text("c_allocationline_id").alias("line_label"))


@erp_job
def bank_line_dimension(tables: ErpTables) -> DataFrame:
    """Bank statement (labelled by id, standing in for its number), then line number."""
    return tables.c_bankstatementline.select(
        "c_bankstatementline_id", "c_bankstatement_id", id_text("c_bankstatement_id").alias("statement_label"),
        "line", id_text("line").alias("line_label"))


@erp_job
def document_type_dimension(tables: ErpTables) -> DataFrame:
    """Document types present in the ledger, labelled and sorted by ERP table name.

    A type without any document is labelled ``AD_Table_<id>``.
    """
    names = tables.ledger_document.groupBy("ad_table_id").agg(F.min("tablename").alias("name"))
    label = F.coalesce("name", F.concat(F.lit("AD_Table_"), id_text("ad_table_id")))
    return tables.fact_acct.select("ad_table_id").distinct().join(names, "ad_table_id", "left").select(
        "ad_table_id", label.alias("label"), label.alias("sort_key"),
        F.col("ad_table_id").isin(*[tables.types[t] for t in DOCUMENT_TABLES]).alias("decoded"))


@erp_job
def payment_dimension(tables: ErpTables) -> DataFrame:
    """Every payment that a fact can name, labelled by document number and accounting date.

    Facts take payments from their own postings, from allocation lines and from
    bank lines and their references; postings without one name the placeholder.
    A payment without a document is labelled by its id.
    """
    refs = tables.c_bankstatementline.select(F.explode("refs").alias("r")).select("r.c_payment_id")
    posted = ledger(tables, ["ad_table_id", "record_id"], where=F.col("ad_table_id") == tables.types[PAYMENT])
    named = (posted.select(F.col("record_id").alias("c_payment_id"))
             .unionByName(tables.c_allocationline.select("c_payment_id"))
             .unionByName(tables.c_bankstatementline.select("c_payment_id")).unionByName(refs)
             .unionByName(tables.spark.range(PLACEHOLDER_ID, PLACEHOLDER_ID + 1).withColumnRenamed("id", "c_payment_id")))
    documents = tables.ledger_document.where(F.col("ad_table_id") == tables.types[PAYMENT]).select(
        F.col("document_id").alias("c_payment_id"), "documentno", "dateacct")
    members = named.where("c_payment_id IS NOT NULL").distinct().join(documents, "c_payment_id", "full")
    return members.select("c_payment_id", numbered_label("c_payment_id").alias("label"),
                          F.coalesce("documentno", id_text("c_payment_id")).alias("sort_key"))


def numbered_label(id_column: str) -> Column:
    """Document number, or id without one, and the accounting date if known."""
    number = F.coalesce("documentno", id_text(id_column))
    return F.coalesce(document_label(number, F.col("dateacct")), number)


def _line_members(tables: ErpTables, table_id: int, named: DataFrame | None = None) -> DataFrame:
    """``(record_id, line_id, documentno, line)`` of every line that a document has or a posting or ``named`` row names.

    A line deleted from its document has no line number.
    """
    table_id = tables.types[table_id]
    documents = tables.ledger_document.where(F.col("ad_table_id") == table_id)
    lines = documents.select(F.col("document_id").alias("record_id"), F.explode("lines").alias("l")).select(
        "record_id", "l.line_id", "l.line")
    posted = ledger(tables, ["ad_table_id", "record_id", "line_id"], where=F.col("ad_table_id") == table_id).select(
        "record_id", "line_id", F.lit(None).cast("int").alias("line"))
    every = lines.unionByName(posted)
    if named is not None:
        every = every.unionByName(named.withColumn("line", F.lit(None).cast("int")))
    # Where a line is named several times, its document knows best.
    members = every.where("line_id IS NOT NULL").groupBy("line_id").agg(
        F.min_by("record_id", F.struct(F.col("line").isNull(), "record_id")).alias("record_id"), F.min("line").alias("line"))
    return members.join(documents.select(F.col("document_id").alias("record_id"), "documentno"), "record_id", "left")


@erp_job
def invoice_line_dimension(tables: ErpTables) -> DataFrame:
    """Invoice (labelled by id), then line number, for every line of an invoice, posting or match."""
    matched = tables.m_matchinv.select(F.col("c_invoice_id").alias("record_id"), F.col("c_invoiceline_id").alias("line_id"))
    return _line_members(tables, INVOICE, matched).select(
        F.col("line_id").alias("c_invoiceline_id"), F.col("record_id").alias("c_invoice_id"),
        id_text("record_id").alias("invoice_label"), "documentno", "line",
        F.coalesce(id_text("line"), id_text("line_id")).alias("line_label"))


def _line_dimension(tables: ErpTables, table_id: int, line_key: str, header_key: str) -> DataFrame:
    return _line_members(tables, table_id).select(
        F.col("line_id").alias(line_key), F.col("record_id").alias(header_key),
        F.coalesce("documentno", id_text("record_id")).alias("document_label"), "line",
        F.coalesce(id_text("line"), id_text("line_id")).alias("line_label"))


@erp_job
def shipment_line_dimension(tables: ErpTables) -> DataFrame:
    """Shipment document number, then line number."""
    return _line_dimension(tables, SHIPMENT, "m_inoutline_id", "m_inout_id")


@erp_job
def movement_line_dimension(tables: ErpTables) -> DataFrame:
    """Stock movement document number, then line number."""
    return _line_dimension(tables, MOVEMENT, "m_movementline_id", "m_movement_id")


# --- trees -----------------------------------------------------------------------------------

@erp_job
def account_closure(tables: ErpTables, tree: Tree | None = None) -> DataFrame:
    """All ancestor/descendant pairs of the account tree, each account with itself at 0."""
    tree = tree or account_tree(tables)
    return tree.closure.select(F.col("ancestor_id").cast("bigint"), F.col("node_id").alias("account_id"),
                               F.col("distance").cast("int"))


@erp_job
def account_members_ordered(tables: ErpTables, tree: Tree | None = None) -> DataFrame:
    """Accounts in display order: parents before subtrees, siblings by code then id."""
    tree = tree or account_tree(tables)
    nodes = tree.nodes.join(tree.edges, "node_id").withColumn("_id", F.col("node_id"))
    paths = sibling_order_paths(nodes, tree.closure, "c_element_id", ["value", "_id"])
    out = nodes.join(paths, "node_id")
    position = F.row_number().over(Window.partitionBy("c_element_id").orderBy("path"))
    return out.select("c_element_id", position.cast("int").alias("position"),
                      F.col("node_id").alias("account_id"), F.col("parent_id").alias("parent_account_id"),
                      F.col("depth").cast("int").alias("depth"), "label")


@erp_job
def cost_centre_dimension(tables: ErpTables, tree: Tree | None = None) -> DataFrame:
    """Cost centres with the parent implied by the dotted code, depth and label."""
    tree = tree or cost_centre_tree(tables)
    depth = tree.closure.groupBy("node_id").agg(F.max("distance").cast("int").alias("depth"))
    return (tree.nodes.join(tree.edges, "node_id").join(depth, "node_id")
            .select(F.col("node_id").alias("c_activity_id"), "value", "parent_id", "depth", "label"))
