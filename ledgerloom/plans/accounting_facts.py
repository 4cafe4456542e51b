"""Build the enriched accounting fact table from every ledger posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import accounting_day, month_key
from ledgerloom.operators.dates import extend_dates, link_dates, posting_days
from ledgerloom.operators.facts import (
    ENRICHED_COLUMNS, ENRICHED_TYPES, FACT_OUTPUT_COLUMNS, attach_status_key, bank_line_references, decode_document_keys,
    default_keys, enrichment_lookup, fact_rows, posted_statuses,
)
from ledgerloom.plans.store import FactStore, month_slices
from ledgerloom.session import new_work_dir
from ledgerloom.sources.tables import ErpTables, erp_job, ledger, without_copies


# Ledger columns that decoding, defaults, status keys and enrichment read.
KEY_SOURCE_COLUMNS = ["ad_table_id", "record_id", "line_id", "subline_id", "c_bpartner_id", "docstatus", "dateacct"]


def fact_view(tables: ErpTables, postings: DataFrame | None = None,
              ledger_columns: list[str] | None = None) -> DataFrame:
    """Fact rows of distinct postings (all of the ledger unless ``postings`` is given).

    The result is lazy and not yet date-keyed; ``postings`` must hold one row
    per ``fact_acct_id`` with the ledger's columns.  ``ledger_columns`` limits
    the ledger columns carried (the key sources are always kept), so that
    de-duplication shuffles only what a report needs.
    """
    if postings is None:
        cols = None if ledger_columns is None else list(dict.fromkeys([*KEY_SOURCE_COLUMNS, *ledger_columns]))
        postings = ledger(tables, cols)
    statuses = posted_statuses(tables.ad_ref_list)
    lookup = enrichment_lookup(tables.c_allocationline, tables.m_matchinv, tables.c_invoice,
                               statuses, tables.c_bankstatementline, tables.types)
    refs = bank_line_references(tables.c_bankstatementline)
    return fact_rows(postings, statuses, lookup, refs, tables.types)


def postings_by_month(postings: DataFrame, values: DataFrame) -> DataFrame:
    """Each posting once, brought together as the store writes its months, and what was looked up for it.

    ``values`` holds ``fact_acct_id``, ``account_id``, ``acct_month`` and a struct ``_values``
    for some postings; they find it as ``_taken``, the others NULL.  Whole postings
    are sorted once: copies and values lie together in the order of the files.
    """
    postings = postings.withColumn("acct_month", month_key(accounting_day("dateacct")))
    rows = month_slices(postings)(postings.unionByName(values, allowMissingColumns=True))
    together = ["acct_month", "account_id", "fact_acct_id", "_slice"]
    rows = without_copies(rows, together).withColumn("_taken", F.max("_values").over(Window.partitionBy(*together)))
    return rows.where("_values IS NULL").drop("_slice", "_values")


def facts_by_month(tables: ErpTables, postings: DataFrame | None = None) -> DataFrame:
    """Fact rows of the ledger (or of ``postings``, copies allowed), brought together as the store writes its months.

    Whole postings are shuffled once, for copies and files alike.  Those that
    take values from their document look these up by their keys alone; the
    values then travel with the whole postings and are taken over by id.
    """
    postings = tables.fact_acct if postings is None else postings
    types = [tables.types[t] for t in ENRICHED_TYPES]
    linked = postings.where(F.col("ad_table_id").isin(*types)).select(
        "fact_acct_id", "account_id", *KEY_SOURCE_COLUMNS).distinct()
    values = fact_view(tables, linked).select(
        "fact_acct_id", "account_id", "acct_month", F.struct(*ENRICHED_COLUMNS).alias("_values"))
    facts = default_keys(decode_document_keys(postings_by_month(postings, values), tables.types))
    facts = attach_status_key(facts, posted_statuses(tables.ad_ref_list))
    taken = {c: F.when(F.col("_taken").isNotNull(), F.col(f"_taken.{c}")).otherwise(F.col(c)) for c in ENRICHED_COLUMNS}
    return facts.withColumns(taken).withColumn("date_acct", accounting_day("dateacct")).drop("_taken")


def accounting_facts(tables: ErpTables) -> DataFrame:
    """The published columns of every fact (without writing anything)."""
    return fact_view(tables).select(*FACT_OUTPUT_COLUMNS)


def build_fact_table(tables: ErpTables, store: FactStore) -> FactStore:
    """Full build: date dimension, fact table and load state (every posting ``U``).

    The posting days come from a scan of ``dateacct`` alone; the calendar-
    bounded date dimension is then broadcast into the single pass that
    decodes, enriches and writes the facts by month.  The load state is
    derived from the written fact ids.
    """
    write_dates_for(store, posting_days(tables.fact_acct.select("dateacct")))
    view = (facts_by_month(tables).withColumn("accountingfactsstatus", F.lit("U"))
            .withColumn("datedimension_id", F.lit(None).cast("bigint")))
    store.write_facts(link_dates(view, store.dates()), together=True)
    store.write_state(store.facts().select("fact_acct_id", F.lit("U").alias("status")))
    return store


def write_dates_for(store: FactStore, days: DataFrame) -> None:
    """Append the days the stored date dimension lacks (or create it)."""
    existing = store.dates()
    store.write_dates(extend_dates(existing, days), append=existing is not None)


def store_for(tables: ErpTables, store_root: str | None, label: str) -> FactStore:
    """The store at ``store_root``, or a fresh one under the checkpoint folder."""
    return FactStore(tables.spark, store_root or new_work_dir(tables.spark, label))


@erp_job
def accounting_facts_job(tables: ErpTables) -> DataFrame:
    """The published fact columns, computed without writing (for ad-hoc use)."""
    return accounting_facts(tables)


@erp_job
def build_accounting_facts(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Full build into a store; returns the published columns of the written facts."""
    store = store_for(tables, store_root, "facts")
    build_fact_table(tables, store)
    return store.facts().select(*FACT_OUTPUT_COLUMNS)


@erp_job
def build_date_dimension(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Write (or extend) the date dimension of all posting days and return it.

    Days already in the store keep their keys; new days are numbered upward
    from the highest key in date order.
    """
    store = store_for(tables, store_root, "dates")
    write_dates_for(store, posting_days(tables.fact_acct.select("dateacct")))
    return store.dates().select("datedimension_id", "date", "year", "month", "day", "dow", "doy",
                                "quarter", "week", "iso_year")
