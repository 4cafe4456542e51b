"""From ledger postings to enriched accounting facts.

A posting names its source document polymorphically: ``ad_table_id`` says
which document type ``record_id``, ``line_id`` and ``subline_id`` point to.
The fact table splits these into sixteen typed keys, defaults missing payment,
invoice and partner keys to the placeholder 100, attaches the key of the
posted document status, and enriches three document types from their source
tables:

* allocation postings take payment and invoice from their allocation line;
* invoice-match postings take invoice, invoice line and status from the
  matched invoice, when that invoice is posted;
* bank-statement postings take the payment of their line reference, else of
  their statement line.

All three enrichments run as one left join against a single lookup keyed by
``(ad_table_id, document key)``, plus one join for bank line references, and
only the postings of those three types take part in either join: the other
postings bypass both shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import accounting_day, month_key
from ledgerloom.operators.joins import spread_nulls

# Document types of the ledger (ad_table_id) and their ERP table names.
INVOICE = 540318
PAYMENT = 540335
ALLOCATION = 540735
INVOICE_MATCH = 540472
BANK_STATEMENT = 540392
SHIPMENT = 540319
STOCK_COUNT = 540321
MOVEMENT = 540323
JOURNAL = 540224
DOCUMENT_TABLES = {
    INVOICE: "C_Invoice",
    PAYMENT: "C_Payment",
    ALLOCATION: "C_AllocationHdr",
    INVOICE_MATCH: "M_MatchInv",
    BANK_STATEMENT: "C_BankStatement",
    SHIPMENT: "M_InOut",
    STOCK_COUNT: "M_Inventory",
    MOVEMENT: "M_Movement",
    JOURNAL: "GL_Journal",
}


class DocumentTypes(dict):
    """The ids that a ledger gives to the document types, by their usual ids above.

    Types it doesn't list keep their usual id.
    """

    def __missing__(self, usual: int) -> int:
        return usual


USUAL_TYPES = DocumentTypes()

# Typed document keys: (fact column, document type, ledger column it comes from).
DOCUMENT_KEYS = [
    ("m_matchinv_id", INVOICE_MATCH, "record_id"),
    ("m_inventory_id", STOCK_COUNT, "record_id"),
    ("m_inventoryline_id", STOCK_COUNT, "line_id"),
    ("gl_journal_id", JOURNAL, "record_id"),
    ("m_inout_id", SHIPMENT, "record_id"),
    ("m_inoutline_id", SHIPMENT, "line_id"),
    ("c_payment_id", PAYMENT, "record_id"),
    ("c_invoice_id", INVOICE, "record_id"),
    ("c_invoiceline_id", INVOICE, "line_id"),
    ("c_bankstatement_id", BANK_STATEMENT, "record_id"),
    ("c_bankstatementline_id", BANK_STATEMENT, "line_id"),
    ("c_bankstatementline_ref_id", BANK_STATEMENT, "subline_id"),
    ("m_movement_id", MOVEMENT, "record_id"),
    ("m_movementline_id", MOVEMENT, "line_id"),
    ("c_allocationhdr_id", ALLOCATION, "record_id"),
    ("c_allocationline_id", ALLOCATION, "line_id"),
]
KEY_COLUMNS = [k for k, _, _ in DOCUMENT_KEYS]

# The document status reference list and the statuses that count as posted.
DOC_STATUS_LIST = 131
POSTED_STATUSES = ("CO", "CL", "RE", "VO")
# Placeholder record that stands in for a missing payment, invoice or partner.
PLACEHOLDER_ID = 100
DEFAULTED_KEYS = ("c_payment_id", "c_invoice_id", "c_bpartner_id")
# Document types whose postings take values from their document, and the columns they take.
ENRICHED_TYPES = (ALLOCATION, INVOICE_MATCH, BANK_STATEMENT)
ENRICHED_COLUMNS = ["c_payment_id", "c_invoice_id", "c_invoiceline_id", "docstatus", "status_key"]


def read_document_types(documents: DataFrame) -> DocumentTypes:
    """The type ids of a ledger whose ``documents`` name the ERP table of their type.

    Two ids for one table are an error.
    """
    usual = {name: table_id for table_id, name in DOCUMENT_TABLES.items()}
    types = DocumentTypes()
    named = documents.where(F.col("tablename").isin(*usual)).select("ad_table_id", "tablename").distinct()
    for row in named.collect():  # one row per document type
        if types.setdefault(usual[row.tablename], row.ad_table_id) != row.ad_table_id:
            raise ValueError(f"document type {row.tablename} has several ids")
    return types


def decode_document_keys(ledger: DataFrame, types: DocumentTypes = USUAL_TYPES) -> DataFrame:
    """Add the sixteen typed document keys; keys of other types are NULL."""
    t = F.col("ad_table_id")
    return ledger.select("*", *[F.when(t == F.lit(types[tid]), F.col(src)).cast("bigint").alias(key)
                                for key, tid, src in DOCUMENT_KEYS])


def default_keys(df: DataFrame, sentinel: int = PLACEHOLDER_ID) -> DataFrame:
    """NULL payment, invoice and partner keys become the placeholder id."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(sentinel).cast("bigint")) for k in DEFAULTED_KEYS})


def posted_statuses(ref_list: DataFrame) -> DataFrame:
    """``(status_value, status_key, status_name)`` of the posted document statuses.

    Only entries of the status list count: other lists reuse the same codes.
    Should a code occur twice in the list, its lowest id is used, so a status
    joins to at most one key.
    """
    return (ref_list.where((F.col("ad_reference_id") == DOC_STATUS_LIST)
                           & F.col("value").isin(*POSTED_STATUSES))
            .groupBy(F.col("value").alias("status_value"))
            .agg(F.min_by(F.struct("ad_ref_list_id", "name"), "ad_ref_list_id").alias("_e"))
            .select("status_value", F.col("_e.ad_ref_list_id").alias("status_key"),
                    F.col("_e.name").alias("status_name")))


def attach_status_key(df: DataFrame, statuses: DataFrame, status_col: str = "docstatus") -> DataFrame:
    """Add ``status_key`` for posted statuses; other statuses keep their row with NULL."""
    s = statuses.select("status_value", "status_key")
    return df.join(s, df[status_col] == s["status_value"], "left").drop("status_value")


def enrichment_lookup(allocation_lines: DataFrame, matches: DataFrame, invoices: DataFrame,
                      statuses: DataFrame, bank_lines: DataFrame, types: DocumentTypes = USUAL_TYPES) -> DataFrame:
    """One lookup row per enrichable document, keyed by ``(ad_table_id, enrich_key)``.

    * allocation line with a payment or an invoice: both values, NULLs included;
    * invoice match whose invoice is posted: invoice, invoice line, status, key;
    * bank statement line: its payment (the fallback when no reference has one).
    """
    null_id = F.lit(None).cast("bigint")
    null_text = F.lit(None).cast("string")
    alloc = (allocation_lines
             .where(F.col("c_payment_id").isNotNull() | F.col("c_invoice_id").isNotNull())
             .select(F.lit(types[ALLOCATION]).cast("bigint").alias("ad_table_id"),
                     F.col("c_allocationline_id").alias("enrich_key"),
                     F.col("c_payment_id").alias("new_payment"), F.col("c_invoice_id").alias("new_invoice"),
                     null_id.alias("new_invoiceline"), null_text.alias("new_docstatus"),
                     null_id.alias("new_status_key")))
    inv = invoices.select(F.col("c_invoice_id").alias("_inv"), F.col("docstatus").alias("_inv_status"))
    st = statuses.select("status_value", "status_key")
    match = (matches.join(inv, matches["c_invoice_id"] == inv["_inv"])
             .join(st, F.col("_inv_status") == st["status_value"])
             .select(F.lit(types[INVOICE_MATCH]).cast("bigint").alias("ad_table_id"),
                     F.col("m_matchinv_id").alias("enrich_key"),
                     null_id.alias("new_payment"), F.col("c_invoice_id").alias("new_invoice"),
                     F.col("c_invoiceline_id").alias("new_invoiceline"),
                     F.col("_inv_status").alias("new_docstatus"),
                     F.col("status_key").alias("new_status_key")))
    bank = bank_lines.select(F.lit(types[BANK_STATEMENT]).cast("bigint").alias("ad_table_id"),
                             F.col("c_bankstatementline_id").alias("enrich_key"),
                             F.col("c_payment_id").alias("new_payment"), null_id.alias("new_invoice"),
                             null_id.alias("new_invoiceline"), null_text.alias("new_docstatus"),
                             null_id.alias("new_status_key"))
    return alloc.unionByName(match).unionByName(bank).withColumn("_hit", F.lit(True))


def bank_line_references(bank_lines: DataFrame) -> DataFrame:
    """``(ref_id, ref_payment, ref_partner)`` of every bank line reference.

    References are nested in their statement line; a posting names one by id
    alone.  Should an id occur twice, the one under the lowest line wins.
    """
    refs = bank_lines.select("c_bankstatementline_id", F.explode("refs").alias("r")).select(
        "c_bankstatementline_id", F.col("r.c_bankstatementline_ref_id").alias("ref_id"),
        F.col("r.c_payment_id").alias("ref_payment"), F.col("r.c_bpartner_id").alias("ref_partner"))
    return (refs.where(F.col("ref_id").isNotNull())
            .groupBy("ref_id")
            .agg(F.min_by(F.struct("ref_payment", "ref_partner"), "c_bankstatementline_id").alias("_r"))
            .select("ref_id", "_r.ref_payment", "_r.ref_partner"))


def _enrich_key(types: DocumentTypes) -> Column:
    t = F.col("ad_table_id")
    return (F.when(t == types[ALLOCATION], F.col("c_allocationline_id"))
            .when(t == types[INVOICE_MATCH], F.col("m_matchinv_id"))
            .when(t == types[BANK_STATEMENT], F.col("c_bankstatementline_id")))


def enrich(facts: DataFrame, lookup: DataFrame, refs: DataFrame, types: DocumentTypes = USUAL_TYPES) -> DataFrame:
    """Apply allocation, match and bank enrichment to decoded, defaulted facts.

    Postings of the other types skip both joins; the rest join the lookup on
    ``(ad_table_id, enrich_key)`` and bank postings also join their line
    reference.  NULL join keys are spread (see ``spread_nulls``) so a sort-merge
    plan at scale has no NULL hot spot.
    """
    cols = facts.columns
    enrichable = F.col("ad_table_id").isin(*[types[t] for t in ENRICHED_TYPES])
    rest = facts.where(~enrichable)
    work = facts.where(enrichable).withColumn("_ek", spread_nulls(_enrich_key(types), F.col("fact_acct_id")))
    lk = lookup.withColumnRenamed("ad_table_id", "_lt").withColumnRenamed("enrich_key", "_ek")
    work = work.join(lk, (work["ad_table_id"] == lk["_lt"]) & (work["_ek"] == lk["_ek"]), "left").drop(lk["_ek"])
    ref_key = F.when(F.col("ad_table_id") == types[BANK_STATEMENT], F.col("c_bankstatementline_ref_id"))
    work = work.withColumn("_rk", spread_nulls(ref_key, F.col("fact_acct_id")))
    work = work.join(refs, work["_rk"] == refs["ref_id"], "left")
    t = F.col("ad_table_id")
    hit = F.col("_hit").isNotNull()
    is_alloc = hit & (t == types[ALLOCATION])
    is_match = hit & (t == types[INVOICE_MATCH])
    is_bank = hit & (t == types[BANK_STATEMENT])
    updates = {
        "c_payment_id": F.when(is_alloc, F.col("new_payment"))
                         .when(is_bank, F.coalesce(F.col("ref_payment"), F.col("new_payment")))
                         .otherwise(F.col("c_payment_id")),
        "c_invoice_id": F.when(is_alloc | is_match, F.col("new_invoice")).otherwise(F.col("c_invoice_id")),
        "c_invoiceline_id": F.when(is_match, F.col("new_invoiceline")).otherwise(F.col("c_invoiceline_id")),
        "docstatus": F.when(is_match, F.col("new_docstatus")).otherwise(F.col("docstatus")),
        "status_key": F.when(is_match, F.col("new_status_key")).otherwise(F.col("status_key")),
    }
    work = work.select(*[updates[c].alias(c) if c in updates else F.col(c) for c in cols])
    return rest.unionByName(work)


def fact_rows(ledger: DataFrame, statuses: DataFrame, lookup: DataFrame, refs: DataFrame,
              types: DocumentTypes = USUAL_TYPES) -> DataFrame:
    """Ledger postings to fact rows: keys, defaults, status key, enrichment, day and month.

    ``ledger`` must already hold one row per posting.
    """
    decoded = default_keys(decode_document_keys(ledger, types))
    keyed = attach_status_key(decoded, statuses)
    enriched = enrich(keyed, lookup, refs, types)
    day = accounting_day("dateacct")
    return enriched.withColumn("date_acct", day).withColumn("acct_month", month_key(day))


# Columns of the fact table beyond the ledger's own.
FACT_EXTRA_COLUMNS = [*KEY_COLUMNS, "status_key", "datedimension_id", "date_acct", "acct_month"]

# The published columns of a fact, in order.
FACT_OUTPUT_COLUMNS = [
    "fact_acct_id", "ad_table_id", "account_id", "amtacctdr", "amtacctcr", "date_acct", "docstatus",
    "status_key", "c_bpartner_id", "c_payment_id", "c_invoice_id", "c_invoiceline_id",
    "c_allocationline_id", "m_matchinv_id", "c_bankstatementline_id", "c_bankstatementline_ref_id",
]
