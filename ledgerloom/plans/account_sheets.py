"""Posting-level outputs: account sheets with a running balance, and facts with the labels of their members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import accounting_day, month_key
from ledgerloom.operators.facts import INVOICE, PAYMENT
from ledgerloom.operators.ordering import running_totals
from ledgerloom.plans import dimension_tables as dims
from ledgerloom.plans.accounting_facts import postings_by_month
from ledgerloom.session import new_work_dir
from ledgerloom.sources.tables import ErpTables, erp_job, ledger


@erp_job
def account_statement(tables: ErpTables) -> DataFrame:
    """Every posting of every account in date order, with the balance (credit minus debit) after it.

    The ledger is cut into ranges of account and date, and each range hands its
    balance on, so a busy account spreads over many tasks.
    """
    facts = ledger(tables, ["account_id", "dateacct", "amtacctcr", "amtacctdr"]).select(
        "account_id", "fact_acct_id", "dateacct", F.col("amtacctcr").alias("credit"), F.col("amtacctdr").alias("debit"),
        (F.col("amtacctcr") - F.col("amtacctdr")).cast("decimal(25,6)").alias("net"))
    return running_totals(facts, ["account_id"], ["dateacct", "fact_acct_id"], "net").select(
        "account_id", "position", "fact_acct_id", "dateacct", "credit", "debit",
        F.col("total").cast("decimal(35,6)").alias("balance"))


def labelled_facts(tables: ErpTables) -> DataFrame:
    """Every posting with the labels of the members that its own keys name; a missing member leaves its label null.

    The postings come together by accounting month before they get their labels, so the long rows need no shuffle.
    """
    postings = tables.fact_acct.select(
        "fact_acct_id", "ad_table_id", "record_id", "account_id", "c_activity_id", "c_bpartner_id", "m_product_id",
        "c_period_id", "docstatus", "dateacct", "amtacctcr", "amtacctdr")
    named_types = [tables.types[INVOICE], tables.types[PAYMENT]]
    documents = tables.ledger_document.where(F.col("ad_table_id").isin(*named_types)).select(
        "ad_table_id", F.col("document_id").alias("record_id"), dims.numbered_label("document_id").alias("_label"))
    named = postings.select("fact_acct_id", "account_id", "ad_table_id", "record_id", "dateacct").join(
        documents, ["ad_table_id", "record_id"]).select(
        "fact_acct_id", "account_id", month_key(accounting_day("dateacct")).alias("acct_month"), F.struct("_label").alias("_values"))
    facts = postings_by_month(postings, named)
    members = [
        (dims.document_type_dimension, "ad_table_id", "ad_table_id", {"document_type": "label"}),
        (dims.account_members_ordered, "account_id", "account_id", {"account": "label"}),
        (dims.cost_centre_dimension, "c_activity_id", "c_activity_id", {"cost_centre": "label"}),
        (dims.partner_dimension, "c_bpartner_id", "c_bpartner_id", {"partner_group": "group_label", "partner": "partner_label"}),
        (dims.product_dimension, "m_product_id", "m_product_id", {"product_category": "category_label", "product": "product_label"}),
        (dims.period_dimension, "c_period_id", "c_period_id", {"fiscal_year": "year_label", "period": "period_label"}),
        (dims.status_dimension, "docstatus", "value", {"status": "label"}),
    ]
    # Lists that stay short however long the ledger is; Spark can't tell their size from their plans.
    short = ["ad_table_id", "account_id", "c_activity_id", "c_period_id", "docstatus"]
    for job, key, member_key, labels in members:
        table = job.on_tables(tables).select(F.col(member_key).alias("_key"), *[F.col(c).alias(n) for n, c in labels.items()])
        table = F.broadcast(table) if key in short else table
        facts = facts.join(table, facts[key] == table["_key"], "left").drop("_key")
    label_of = lambda table_id: F.when(F.col("ad_table_id") == tables.types[table_id], F.col("_taken._label"))
    return facts.select(
        "fact_acct_id", accounting_day("dateacct").alias("date_acct"), "document_type", "account", "cost_centre",
        "partner_group", "partner", "product_category", "product", "fiscal_year", "period",
        label_of(INVOICE).alias("invoice"), label_of(PAYMENT).alias("payment"), "status",
        F.col("amtacctcr").alias("credit"), F.col("amtacctdr").alias("debit"))


@erp_job
def export_labelled_facts(tables: ErpTables, out_path: str | None = None) -> DataFrame:
    """Write the labelled facts as a table, by accounting month, and read it back.

    ``out_path`` must not exist yet; it defaults to a new folder below the checkpoint folder.
    """
    path = out_path or new_work_dir(tables.spark, "labelled-facts")
    facts = labelled_facts(tables)
    facts.withColumn("acct_month", month_key(F.col("date_acct"))).sortWithinPartitions("acct_month", "account").write.partitionBy(
        "acct_month").parquet(path)
    return tables.spark.read.parquet(path).select(*facts.columns)
