"""The members of every hierarchy of the cube in display order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import accounting_day
from ledgerloom.operators.facts import INVOICE, MOVEMENT, PAYMENT, SHIPMENT
from ledgerloom.operators.ordering import number_rows
from ledgerloom.plans import dimension_tables as dims
from ledgerloom.plans.hierarchies import Tree, account_tree, cost_centre_tree
from ledgerloom.sources.tables import ErpTables, erp_job


def sort_step(key: Column, text: Column | None = None, number: Column | None = None) -> Column:
    """How a member sorts among its siblings: by text or number, nulls last, then by key."""
    text = F.lit(None).cast("string") if text is None else text
    number = F.lit(None).cast("bigint") if number is None else number.cast("bigint")
    return F.struct((text.isNull() & number.isNull()).alias("unsorted"), text.alias("text"), number.alias("number"),
                    key.cast("bigint").alias("key"))


def levelled_members(name: str, rows: DataFrame, levels: list[tuple[str, Column, Column | None]]) -> DataFrame:
    """Members of a hierarchy with fixed levels, each given as key column, sort step and label.

    ``path`` holds the steps from the top member down.  Arrays compare item by
    item and a beginning sorts first, so sorting by it puts parents directly before their subtrees.
    """
    members = [F.struct(F.lit(depth).alias("depth"), F.array(*[step for _, step, _ in levels[:depth + 1]]).alias("path"),
                        F.col(key).cast("string").alias("member"),
                        (F.lit(None).cast("string") if label is None else label).alias("label"))
               for depth, (key, _, label) in enumerate(levels)]
    return (rows.select(F.explode(F.array(*members)).alias("m")).select("m.*").where("member IS NOT NULL")
            .groupBy("path", "member", "depth").agg(F.min("label").alias("label"))
            .select(F.lit(name).alias("hierarchy"), "path", "depth", "member", "label"))


def tree_members(name: str, tree: Tree) -> DataFrame:
    """Members of a ragged tree; siblings sort by ``value``."""
    steps = tree.nodes.select(F.col("node_id").alias("ancestor_id"), sort_step(F.col("node_id"), F.col("value")).alias("step"))
    above = F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("up"), "step")))
    paths = tree.closure.join(steps, "ancestor_id").groupBy("node_id").agg(above.alias("above"))
    return paths.join(tree.nodes.select("node_id", "label"), "node_id").select(
        F.lit(name).alias("hierarchy"), F.col("above.step").alias("path"), (F.size("above") - 1).alias("depth"),
        F.col("node_id").cast("string").alias("member"), "label")


def all_members(tables: ErpTables) -> list[DataFrame]:
    """The members of each hierarchy with the path that they sort by."""
    c = F.col
    dim = lambda job: job.on_tables(tables)
    days = tables.fact_acct.select(accounting_day("dateacct").alias("date")).distinct().select(
        F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("week"))
    documents = tables.ledger_document
    lines = documents.select("ad_table_id", "document_id", "documentno", F.explode("lines").alias("l")).select(
        "ad_table_id", "document_id", "documentno", "l.line_id", "l.line")

    def document_lines(name: str, table_id: int, number: Column | None) -> DataFrame:
        return levelled_members(name, lines.where(c("ad_table_id") == tables.types[table_id]), [
            ("document_id", sort_step(c("document_id"), number), None), ("line_id", sort_step(c("line_id"), number=c("line")), None)])

    def plain(*keys: str) -> list[tuple]:
        return [(key, sort_step(c(key)), None) for key in keys]

    return [
        levelled_members("product", dim(dims.product_dimension), [
            ("m_product_category_id", sort_step(c("m_product_category_id")), c("category_label")),
            ("m_product_id", sort_step(c("m_product_id")), c("product_label"))]),
        levelled_members("partner", dim(dims.partner_dimension), [
            ("c_bp_group_id", sort_step(c("c_bp_group_id"), c("group_order")), c("group_label")),
            ("c_bpartner_id", sort_step(c("c_bpartner_id"), c("partner_order")), c("partner_label"))]),
        levelled_members("period", tables.c_period, [
            ("c_year_id", sort_step(c("c_year_id"), c("fiscalyear")), c("fiscalyear")),
            ("c_period_id", sort_step(c("c_period_id"), number=F.unix_micros(c("startdate").cast("timestamp"))), c("name"))]),
        levelled_members("allocation", dim(dims.allocation_dimension), [
            ("c_allocationhdr_id", sort_step(c("c_allocationhdr_id")), c("header_label")),
            ("c_allocationline_id", sort_step(c("c_allocationline_id")), c("line_label"))]),
        levelled_members("bank_line", dim(dims.bank_line_dimension), [
            ("c_bankstatement_id", sort_step(c("c_bankstatement_id")), c("statement_label")),
            ("c_bankstatementline_id", sort_step(c("c_bankstatementline_id"), number=c("line")), c("line_label"))]),
        levelled_members("invoice", dim(dims.invoice_dimension), [
            ("c_invoice_id", sort_step(c("c_invoice_id"), c("sort_key")), c("label"))]),
        levelled_members("status", dim(dims.status_dimension), [
            ("ad_ref_list_id", sort_step(c("ad_ref_list_id"), c("value")), c("label"))]),
        levelled_members("document_type", documents, [
            ("ad_table_id", sort_step(c("ad_table_id"), c("tablename")), None)]),
        levelled_members("payment", documents.where(c("ad_table_id") == tables.types[PAYMENT]), [
            ("document_id", sort_step(c("document_id"), c("documentno")), None)]),
        document_lines("invoice_line", INVOICE, None),
        document_lines("shipment_line", SHIPMENT, c("documentno")),
        document_lines("movement_line", MOVEMENT, c("documentno")),
        levelled_members("date", days, plain("year", "month", "day")),
        levelled_members("week", days, plain("year", "week")),
        tree_members("account", account_tree(tables)),
        tree_members("cost_centre", cost_centre_tree(tables)),
    ]


@erp_job
def hierarchy_members_ordered(tables: ErpTables) -> DataFrame:
    """Every member of every hierarchy, numbered in display order: parents directly before their subtrees.

    ``member`` is the key as text; days and weeks, payments, document types and
    document lines have no label of their own.
    """
    members = reduce(DataFrame.unionByName, all_members(tables))
    return number_rows(members, ["hierarchy"], ["path"]).select(
        "hierarchy", (F.col("position") + 1).alias("position"), F.col("depth").cast("int"), "member", "label")
