"""Column contracts of the ERP tables the jobs read.

Each contract lists the columns a job needs and their Spark types.  Reading
through a contract selects exactly these columns (extra source columns are
ignored) and fails with the column's name when one is missing.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
AMOUNT = T.DecimalType(24, 6)
RATE = T.DecimalType(24, 12)
TEXT = T.StringType()
NTZ = T.TimestampNTZType()
TSZ = T.TimestampType()
INT = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The ledger: one posting per fact_acct_id, debit and credit in separate columns.
FACT_ACCT = _struct(
    ("fact_acct_id", ID), ("ad_client_id", ID), ("ad_org_id", ID), ("c_acctschema_id", ID),
    ("account_id", ID), ("ad_table_id", ID), ("record_id", ID), ("line_id", ID), ("subline_id", ID),
    ("c_period_id", ID), ("dateacct", NTZ), ("datetrx", NTZ), ("postingtype", TEXT),
    ("c_currency_id", ID), ("amtsourcedr", AMOUNT), ("amtsourcecr", AMOUNT), ("amtacctdr", AMOUNT),
    ("amtacctcr", AMOUNT), ("currencyrate", RATE), ("qty", AMOUNT), ("c_uom_id", ID),
    ("m_product_id", ID), ("c_bpartner_id", ID), ("c_activity_id", ID), ("c_tax_id", ID),
    ("c_project_id", ID), ("c_salesregion_id", ID), ("user1_id", ID), ("description", TEXT),
    ("docstatus", TEXT), ("accountingfactsstatus", TEXT), ("isactive", TEXT), ("created", TSZ),
    ("createdby", ID), ("updated", TSZ), ("updatedby", ID),
)

AD_REF_LIST = _struct(("ad_ref_list_id", ID), ("ad_reference_id", ID), ("value", TEXT),
                      ("name", TEXT), ("isactive", TEXT))

C_ELEMENTVALUE = _struct(("c_elementvalue_id", ID), ("c_element_id", ID), ("value", TEXT),
                         ("name", TEXT), ("accounttype", TEXT), ("issummary", TEXT),
                         ("isactive", TEXT), ("parent_id", ID))

C_ACTIVITY = _struct(("c_activity_id", ID), ("value", TEXT), ("name", TEXT), ("isactive", TEXT))

C_BPARTNER = _struct(("c_bpartner_id", ID), ("value", TEXT), ("name", TEXT), ("name2", TEXT),
                     ("c_bp_group_id", ID), ("group_value", TEXT), ("group_name", TEXT),
                     ("iscustomer", TEXT), ("isvendor", TEXT), ("isactive", TEXT))

M_PRODUCT = _struct(("m_product_id", ID), ("value", TEXT), ("name", TEXT), ("upc", TEXT),
                    ("m_product_category_id", ID), ("category_name", TEXT), ("c_uom_id", ID),
                    ("uomsymbol", TEXT), ("producttype", TEXT), ("isactive", TEXT))

C_PERIOD = _struct(("c_period_id", ID), ("c_year_id", ID), ("fiscalyear", TEXT), ("name", TEXT),
                   ("periodno", INT), ("startdate", NTZ), ("enddate", NTZ), ("periodtype", TEXT))

C_INVOICE = _struct(("c_invoice_id", ID), ("documentno", TEXT), ("c_bpartner_id", ID),
                    ("issotrx", TEXT), ("docstatus", TEXT), ("dateinvoiced", NTZ),
                    ("dateacct", NTZ), ("grandtotal", AMOUNT), ("c_currency_id", ID),
                    ("ad_org_id", ID))

C_ALLOCATIONLINE = _struct(("c_allocationline_id", ID), ("c_allocationhdr_id", ID),
                           ("c_invoice_id", ID), ("c_payment_id", ID), ("c_bpartner_id", ID),
                           ("amount", AMOUNT), ("datetrx", NTZ), ("isactive", TEXT))

M_MATCHINV = _struct(("m_matchinv_id", ID), ("c_invoice_id", ID), ("c_invoiceline_id", ID),
                     ("m_inoutline_id", ID), ("m_product_id", ID), ("qty", AMOUNT),
                     ("datetrx", NTZ))

BANK_REF = T.StructType([
    T.StructField("c_bankstatementline_ref_id", ID, True),
    T.StructField("c_payment_id", ID, True),
    T.StructField("c_bpartner_id", ID, True),
    T.StructField("trxamt", AMOUNT, True),
])

C_BANKSTATEMENTLINE = _struct(("c_bankstatementline_id", ID), ("c_bankstatement_id", ID),
                              ("line", INT), ("c_payment_id", ID), ("c_bpartner_id", ID),
                              ("stmtamt", AMOUNT), ("valutadate", NTZ),
                              ("refs", T.ArrayType(BANK_REF, True)))

# The prepared order check-up view: one row per check-up record and order line.
CHECKUP_LINE = _struct(
    ("c_order_mfgwarehouse_report_id", ID), ("reportdocumenttype", TEXT), ("c_order_id", ID),
    ("documentno", TEXT), ("poreference", TEXT), ("ad_org_id", ID), ("c_bpartner_id", ID),
    ("datepromised", NTZ), ("docstatus", TEXT), ("m_warehouse_id", ID), ("c_orderline_id", ID),
    ("line", INT), ("linetype", TEXT), ("c_packingmaterial_orderline_id", ID), ("m_product_id", ID),
    ("productvalue", TEXT), ("productname", TEXT), ("ean", TEXT), ("attributes", TEXT),
    ("container", TEXT), ("uomsymbol", TEXT), ("pricelist", AMOUNT), ("priceactual", AMOUNT),
    ("capacity", AMOUNT), ("qtyentered", AMOUNT), ("qtyenteredtu", AMOUNT), ("qtyordered", AMOUNT),
)

# The documents behind the ledger with their numbers and lines.
LEDGER_DOCUMENT = _struct(("document_id", ID), ("ad_table_id", ID), ("tablename", TEXT), ("documentno", TEXT),
                          ("dateacct", NTZ), ("lines", T.ArrayType(T.StructType([
                              T.StructField("line_id", ID, True), T.StructField("line", INT, True)]), True)))

AD_ORG = _struct(("ad_org_id", ID), ("name", TEXT), ("c_bpartner_id", ID), ("taxid", TEXT), ("phone", TEXT),
                 ("fax", TEXT), ("email", TEXT))


def _list(*fields: tuple[str, T.DataType]) -> T.ArrayType:
    return T.ArrayType(_struct(*fields), True)


# A partner's addresses, bank accounts and own names of products.
C_BPARTNER_DETAIL = _struct(
    ("c_bpartner_id", ID),
    ("locations", _list(("c_bpartner_location_id", ID), ("c_location_id", ID), ("name", TEXT), ("isbillto", TEXT),
                        ("isbilltodefault", TEXT), ("isshipto", TEXT), ("isshiptodefault", TEXT), ("isactive", TEXT),
                        ("address1", TEXT), ("postal", TEXT), ("city", TEXT))),
    ("accounts", _list(("c_bp_bankaccount_id", ID), ("accountno", TEXT), ("iban", TEXT), ("isactive", TEXT),
                       ("bank_name", TEXT), ("swiftcode", TEXT))),
    ("products", _list(("m_product_id", ID), ("productno", TEXT), ("productname", TEXT), ("upc", TEXT))))

# Orders with their lines and check-up records.
C_ORDER = _struct(
    ("c_order_id", ID), ("documentno", TEXT), ("poreference", TEXT), ("ad_org_id", ID), ("c_bpartner_id", ID),
    ("issotrx", TEXT), ("docstatus", TEXT), ("datepromised", NTZ), ("preparationdate", NTZ), ("printname", TEXT),
    ("documentnote", TEXT), ("contact_greeting", TEXT), ("contact_title", TEXT), ("contact_firstname", TEXT),
    ("contact_lastname", TEXT), ("contact_phone", TEXT), ("contact_fax", TEXT), ("handover_location", TEXT),
    ("lines", _list(("c_orderline_id", ID), ("line", INT), ("c_bpartner_id", ID), ("m_product_id", ID),
                    ("uomsymbol", TEXT), ("c_packingmaterial_orderline_id", ID), ("pricelist", AMOUNT),
                    ("priceactual", AMOUNT), ("qtyentered", AMOUNT), ("qtyenteredtu", AMOUNT), ("qtyordered", AMOUNT),
                    ("capacity", AMOUNT), ("container", TEXT),
                    ("attributes", _list(("at_value", TEXT), ("ai_value", TEXT))),
                    ("plans", _list(("m_warehouse_id", ID), ("ismanufactured", TEXT), ("isactive", TEXT),
                                    ("ad_user_id", ID))))),
    ("records", _list(("c_order_mfgwarehouse_report_id", ID), ("reportdocumenttype", TEXT), ("m_warehouse_id", ID),
                      ("plantname", TEXT), ("warehouse_name", TEXT))))

CONTRACTS: dict[str, T.StructType] = {
    "ad_org": AD_ORG,
    "c_bpartner_detail": C_BPARTNER_DETAIL,
    "c_order": C_ORDER,
    "ledger_document": LEDGER_DOCUMENT,
    "fact_acct": FACT_ACCT,
    "ad_ref_list": AD_REF_LIST,
    "c_elementvalue": C_ELEMENTVALUE,
    "c_activity": C_ACTIVITY,
    "c_bpartner": C_BPARTNER,
    "m_product": M_PRODUCT,
    "c_period": C_PERIOD,
    "c_invoice": C_INVOICE,
    "c_allocationline": C_ALLOCATIONLINE,
    "m_matchinv": M_MATCHINV,
    "c_bankstatementline": C_BANKSTATEMENTLINE,
    "checkup_line": CHECKUP_LINE,
}
