"""Document-key decoding, defaults and enrichment on hand-built postings."""

from __future__ import annotations


from ledgerloom.operators.facts import (
    ALLOCATION, BANK_STATEMENT, INVOICE, INVOICE_MATCH, JOURNAL, PAYMENT, bank_line_references, enrichment_lookup,
    fact_rows, posted_statuses,
)
from ledgerloom.operators.joins import update_from

LEDGER = ("fact_acct_id long, ad_table_id long, record_id long, line_id long, subline_id long, c_bpartner_id long, "
          "docstatus string, dateacct timestamp_ntz, amtacctdr decimal(24,6), amtacctcr decimal(24,6)")


def _ref_list(spark):
    return spark.createDataFrame(
        [(1, 131, "CO", "Completed"), (2, 131, "DR", "Drafted"), (3, 131, "VO", "Voided"), (4, 135, "CO", "Complete"),
         (5, 131, "CL", "Closed"), (6, 131, "RE", "Reversed")],
        "ad_ref_list_id long, ad_reference_id long, value string, name string")


def _facts(spark, postings):
    import datetime as dt
    from decimal import Decimal
    rows = [(*p, dt.datetime(2024, 5, 6, 7, 8), Decimal("1"), Decimal("0")) for p in postings]
    ledger = spark.createDataFrame(rows, LEDGER)
    statuses = posted_statuses(_ref_list(spark))
    alloc = spark.createDataFrame([(70, 7, None, 700), (71, 7, 800, None), (72, 7, None, None)],
                                  "c_allocationline_id long, c_allocationhdr_id long, c_invoice_id long, c_payment_id long")
    matches = spark.createDataFrame([(40, 900, 9001), (41, 901, 9011), (42, 999, 9991)],
                                    "m_matchinv_id long, c_invoice_id long, c_invoiceline_id long")
    invoices = spark.createDataFrame([(900, "CL"), (901, "DR")], "c_invoice_id long, docstatus string")
    ref = "array<struct<c_bankstatementline_ref_id:long,c_payment_id:long,c_bpartner_id:long,trxamt:decimal(24,6)>>"
    bank = spark.createDataFrame([(50, 5, 1, 555, [(501, 5011, None, None), (502, None, None, None)]),
                                  (51, 5, 2, None, [])],
                                 f"c_bankstatementline_id long, c_bankstatement_id long, line int, c_payment_id long, refs {ref}")
    lookup = enrichment_lookup(alloc, matches, invoices, statuses, bank)
    out = fact_rows(ledger, statuses, lookup, bank_line_references(bank))
    return {r.fact_acct_id: r for r in out.collect()}


def test_keys_defaults_and_status(spark):
    f = _facts(spark, [(1, INVOICE, 10, 11, None, None, "CO"), (2, PAYMENT, 20, None, None, 5, "IN"),
                       (3, JOURNAL, 30, None, None, None, None), (4, 540259, 31, 32, None, 6, "CO")])
    assert (f[1].c_invoice_id, f[1].c_invoiceline_id, f[1].c_payment_id, f[1].c_bpartner_id) == (10, 11, 100, 100)
    assert f[1].status_key == 1                     # list 131, not the action list's CO
    assert (f[2].c_payment_id, f[2].c_invoice_id, f[2].status_key) == (20, 100, None)
    assert (f[3].gl_journal_id, f[3].c_payment_id) == (30, 100)
    assert f[4].m_inout_id is None and f[4].c_invoice_id == 100
    assert str(f[1].date_acct) == "2024-05-06" and f[1].acct_month == 202405


def test_allocation_takes_both_keys_including_null(spark):
    f = _facts(spark, [(1, ALLOCATION, 7, 70, None, None, "CO"), (2, ALLOCATION, 7, 71, None, None, "CO"),
                       (3, ALLOCATION, 7, 72, None, None, "CO"), (4, ALLOCATION, 7, 79, None, None, "CO")])
    assert (f[1].c_payment_id, f[1].c_invoice_id) == (700, None)
    assert (f[2].c_payment_id, f[2].c_invoice_id) == (None, 800)
    assert (f[3].c_payment_id, f[3].c_invoice_id) == (100, 100)      # line without either: no change
    assert (f[4].c_payment_id, f[4].c_invoice_id) == (100, 100)      # unknown line: no change


def test_match_takes_posted_invoice_only(spark):
    f = _facts(spark, [(1, INVOICE_MATCH, 40, None, None, None, None), (2, INVOICE_MATCH, 41, None, None, None, None),
                       (3, INVOICE_MATCH, 42, None, None, None, None)])
    assert (f[1].c_invoice_id, f[1].c_invoiceline_id, f[1].docstatus, f[1].status_key) == (900, 9001, "CL", 5)
    assert (f[2].c_invoice_id, f[2].docstatus, f[2].status_key) == (100, None, None)   # draft invoice
    assert f[3].c_invoice_id == 100                                                      # invoice missing


def test_bank_payment_from_reference_else_line(spark):
    f = _facts(spark, [(1, BANK_STATEMENT, 5, 50, 501, None, "CO"), (2, BANK_STATEMENT, 5, 50, 502, None, "CO"),
                       (3, BANK_STATEMENT, 5, 50, None, None, "CO"), (4, BANK_STATEMENT, 5, 51, 501, None, "CO"),
                       (5, BANK_STATEMENT, 5, 59, 501, None, "CO")])
    assert f[1].c_payment_id == 5011                 # the reference's payment
    assert f[2].c_payment_id == 555                  # reference without payment: the line's
    assert f[3].c_payment_id == 555
    assert f[4].c_payment_id == 5011                 # references are looked up by id alone
    assert f[5].c_payment_id == 100                  # no statement line: unchanged


def test_update_from_copies_nulls(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id long, s string, n long")
    changes = spark.createDataFrame([(1, None, 11)], "id long, s string, n long")
    rows = sorted(update_from(target, changes, "id", ["s", "n"]).collect())
    assert [tuple(r) for r in rows] == [(1, None, 11), (2, "b", 20)]
