"""Order-line operators on small hand-made ERP tables."""

from __future__ import annotations

import datetime as dt

from ledgerloom.operators.documents import org_contact_blocks
from ledgerloom.operators.orders import manufactured_in, partner_product_terms, resolve_container, select_documents

LINES = ("c_order_id long, c_orderline_id long, c_bpartner_id long, datepromised timestamp_ntz, "
         "reportdocumenttype string, m_product_id long, m_hu_pi_item_product_id long")


def _lines(spark):
    d1, d2 = dt.datetime(2024, 3, 1, 8, 0), dt.datetime(2024, 3, 2, 0, 0)
    return spark.createDataFrame([(1, 11, 7, d1, "WH", 100, 500), (1, 12, 7, d1, "WH", 101, None),
                                  (2, 21, 7, d1, "CU", 100, 501), (3, 31, 8, d2, "WH", 102, 500)], LINES)


def test_requests_by_id_or_partner_day(spark):
    requests = spark.createDataFrame([(1, 2, 9, None), (2, None, 7, dt.date(2024, 3, 1)), (3, None, None, None),
                                      (4, 3, 7, dt.date(2024, 3, 1))],
                                     "request_id long, record_id long, c_bpartner_id long, datepromised date")
    got = sorted((r.request_id, r.c_orderline_id) for r in select_documents(_lines(spark), requests, require_type="WH").collect())
    assert got == [(1, 21), (2, 11), (2, 12), (4, 31)]


def test_manufactured_in_a_warehouse(spark):
    planning = spark.createDataFrame([(100, 9, "Y", "Y"), (101, 9, "N", "Y"), (100, 9, "Y", "Y"), (102, 8, "Y", "Y")],
                                     "m_product_id long, m_warehouse_id long, isactive string, ismanufactured string")
    warehouses = spark.createDataFrame([(9, 5), (8, 0)], "m_warehouse_id long, ad_user_id long")
    kept = sorted(r.c_orderline_id for r in manufactured_in(_lines(spark), planning, warehouses, 9).collect())
    assert kept == [11, 21]
    assert manufactured_in(_lines(spark), planning, warehouses, 8).count() == 0
    assert manufactured_in(_lines(spark), planning, warehouses, None).count() == 4


def test_container_follows_the_packing_rule(spark):
    rules = spark.createDataFrame([(500, 12, 600), (501, 6, 601)], "m_hu_pi_item_product_id long, qty long, m_hu_pi_item_id long")
    items = spark.createDataFrame([(600, 70, "MI", None), (601, 71, "MI", None), (602, 70, "PM", 80), (603, 71, "PM", 81),
                                   (604, 71, "PM", 82)],
                                  "m_hu_pi_item_id long, m_hu_pi_version_id long, itemtype string, m_hu_packingmaterial_id long")
    materials = spark.createDataFrame([(80, "IFCO"), (81, "Karton"), (82, "Palette")], "m_hu_packingmaterial_id long, name string")
    got = sorted((r.c_orderline_id, r.capacity, r.container) for r in resolve_container(_lines(spark), rules, items, materials).collect())
    assert got == [(11, 12, "IFCO"), (12, None, None), (21, 6, "Karton"), (21, 6, "Palette"), (31, 12, "IFCO")]


def test_partner_terms_win_column_by_column(spark):
    products = spark.createDataFrame([(100, "P100", "Apfel", "400"), (101, "P101", "Birne", None)],
                                     "m_product_id long, value string, name string, upc string")
    own = spark.createDataFrame([(7, 100, None, "Apfel rot", None)],
                                "c_bpartner_id long, m_product_id long, productno string, productname string, upc string")
    got = {r.c_orderline_id: (r.productvalue, r.productname, r.ean)
           for r in partner_product_terms(_lines(spark), products, own).collect()}
    assert got[11] == ("P100", "Apfel rot", "400") and got[12] == ("P101", "Birne", None)
    assert got[31] == (None, None, None)


def test_org_contact_block_hides_placeholders(spark):
    orgs = spark.createDataFrame([(1, 10, "Org", None, "0300", "-", "x@y.z"), (2, 20, "Zwei", "DE1", None, None, None)],
                                 "ad_org_id long, c_bpartner_id long, name string, taxid string, phone string, fax string, "
                                 "email string")
    locs = spark.createDataFrame([(1, 10, "Y", "Y", "N", "N", "Weg 1", "12345", "Ort")],
                                 "c_bpartner_location_id long, c_bpartner_id long, isbillto string, isbilltodefault string, "
                                 "isshipto string, isshiptodefault string, address1 string, postal string, city string")
    got = {r.ad_org_id: r for r in org_contact_blocks(orgs, locs).collect()}
    assert (got[1].address, got[1].phone, got[1].fax, got[1].email, got[1].vataxid) == ("Weg 1", "0300", None, "x@y.z", None)
    assert (got[2].address, got[2].vataxid, got[2].phone) == (None, "DE1", None)
