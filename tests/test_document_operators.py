"""Document blocks: attribute text, preferred addresses, footers, letterheads, notes."""

from __future__ import annotations

from ledgerloom.operators.documents import (
    BRAND, ORIGIN, attribute_text, footer_lines, letterheads, preferred_billing_location,
)

LOC = ("c_bpartner_location_id long, c_bpartner_id long, isbillto string, isbilltodefault string, isshipto string, "
       "isshiptodefault string, address1 string, postal string, city string")


def test_attribute_text_keeps_repeats_and_skips_nulls(spark):
    rows = [(1, BRAND, "Sol"), (1, ORIGIN, "Spanien"), (2, ORIGIN, "Polen"), (2, BRAND, None), (3, BRAND, "A"),
            (3, BRAND, "A"), (4, 999, "x"), (5, BRAND, None), (0, BRAND, "never")]
    df = spark.createDataFrame(rows, "m_attributesetinstance_id long, at_value long, ai_value string")
    got = {r.m_attributesetinstance_id: r.attributes for r in attribute_text(df).collect()}
    assert got == {1: "Sol, Spanien", 2: "Polen", 3: "A, A"}


def _locations(spark):
    return spark.createDataFrame([
        (11, 1, "N", "N", "Y", "Y", "Ship St", "111", "A"), (12, 1, "Y", "N", "N", "N", "Bill St", "222", "B"),
        (13, 1, "Y", "Y", "N", "N", "Default St", "333", "C"), (21, 2, "N", "N", "N", "Y", None, None, "D")], LOC)


def test_preferred_billing_location_prefers_the_default(spark):
    got = {r.c_bpartner_id: r.c_bpartner_location_id for r in preferred_billing_location(_locations(spark)).collect()}
    assert got == {1: 13, 2: 21}


def test_footers_and_letterheads(spark):
    orgs = spark.createDataFrame([(100, 1, "Org One"), (200, 2, "Org Two")], "ad_org_id long, c_bpartner_id long, name string")
    accounts = spark.createDataFrame([(5, 1, "Bank A", "SWIFTA", "123", "DE00", "Y"), (4, 1, "Bank B", None, "", "DE01", "N"),
                                      (6, 2, "Bank B", None, "", "", "Y")],
                                     "c_bp_bankaccount_id long, c_bpartner_id long, bank_name string, swiftcode string, "
                                     "accountno string, iban string, isactive string")
    foot = {r.ad_org_id: r for r in footer_lines(orgs, _locations(spark), accounts).collect()}
    assert foot[100].address_line == "Org One, Default St, 333, C"
    assert (foot[100].bank_name, foot[100].swift, foot[100].account_no) == ("Bank A", "SWIFTA", "123")
    assert (foot[200].address_line, foot[200].account_no, foot[200].iban, foot[200].swift) == ("Org Two, D", None, None, None)
    heads = {r.ad_org_id: r for r in letterheads(orgs, _locations(spark)).collect()}
    assert (heads[100].address1, heads[100].postal) == ("Default St", "333 ")
    assert (heads[200].address1, heads[200].postal, heads[200].city) == ("", "", "D")
