"""Order sections and requested check-up documents on small hand-made orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.checkup import RECORD
from ledgerloom.plans import checkup_reports as checkup
from ledgerloom.plans import order_documents as orders
from ledgerloom.schemas import AD_ORG, C_BPARTNER, C_BPARTNER_DETAIL, C_ORDER, M_PRODUCT
from ledgerloom.sources.tables import ErpTables

DAY = dt.datetime(2024, 3, 1, 8, 0)


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _line(line_id, line, product, packaging=None, **more):
    return {"c_orderline_id": line_id, "line": line, "c_bpartner_id": 7, "m_product_id": product, "uomsymbol": "kg",
            "c_packingmaterial_orderline_id": packaging, "pricelist": Decimal("1.0004"), "priceactual": Decimal(1),
            "qtyentered": Decimal(5), "qtyenteredtu": Decimal(1), "qtyordered": Decimal(5), "attributes": [],
            "plans": []} | more


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up orders: 1 and 2 completed, 3 a draft, 4 a purchase."""
    planned = [{"m_warehouse_id": 9, "ismanufactured": "Y", "isactive": "Y", "ad_user_id": 3},
               {"m_warehouse_id": 8, "ismanufactured": "Y", "isactive": "Y", "ad_user_id": 0}]
    brand = [{"at_value": "1000001", "ai_value": "Polen"}, {"at_value": "1000015", "ai_value": "Sol"},
             {"at_value": "5", "ai_value": "x"}, {"at_value": "1000015", "ai_value": None}]
    head = {"ad_org_id": 1, "c_bpartner_id": 7, "issotrx": "Y", "docstatus": "CO", "datepromised": DAY, "records": []}
    lines = [_line(11, 10, 100, 13, attributes=brand, plans=planned), _line(12, 20, 100, 13), _line(13, 900, 500),
             _line(14, 910, 500), _line(15, 30, 300), _line(16, 40, 101, 12)]
    return SimpleNamespace(
        c_order=_table(spark, C_ORDER, [
            head | {"c_order_id": 1, "lines": lines, "documentnote": " ", "contact_lastname": "Muster",
                    "contact_phone": "0300"},
            head | {"c_order_id": 2, "lines": [_line(21, 10, 100)], "documentnote": "Note"},
            head | {"c_order_id": 3, "docstatus": "DR", "lines": [_line(31, 10, 100)]},
            head | {"c_order_id": 4, "issotrx": "N", "lines": [_line(41, 10, 100)]}]),
        m_product=_table(spark, M_PRODUCT, [
            {"m_product_id": 100, "value": "P100", "name": "Apfel", "m_product_category_id": 1, "category_name": "Obst"},
            {"m_product_id": 101, "value": "P101", "name": "Birne", "m_product_category_id": 1, "category_name": "Obst"},
            {"m_product_id": 300, "value": "P300", "name": "Ohne Kategorie"},
            {"m_product_id": 500, "value": "P500", "name": "Kiste", "m_product_category_id": 5,
             "category_name": "Packmittel"}]),
        c_bpartner=_table(spark, C_BPARTNER, [{"c_bpartner_id": 7, "value": "K7", "name": " Laden ", "name2": ""}]),
        ad_org=_table(spark, AD_ORG, [{"ad_org_id": 1, "name": "Org", "c_bpartner_id": 7, "phone": "-"}]),
        c_bpartner_detail=_table(spark, C_BPARTNER_DETAIL, [{
            "c_bpartner_id": 7, "accounts": [],
            "products": [{"m_product_id": 100, "productno": None, "productname": "Anders", "upc": "1"},
                         {"m_product_id": 100, "productno": "K-1", "productname": None, "upc": "2"}],
            "locations": [{"c_bpartner_location_id": 1, "c_location_id": None, "isbillto": "Y", "isbilltodefault": "Y"},
                          {"c_bpartner_location_id": 2, "c_location_id": 5, "isbillto": "N", "isbilltodefault": "N",
                           "address1": "Weg 1", "postal": "123", "city": "Ort"}]}]))


def test_goods_are_completed_sales_lines_with_the_partners_terms(tables):
    rows = orders.order_goods_lines.on_tables(tables).orderBy("c_order_id", "position").collect()
    assert [(r.c_order_id, r.line, r.productvalue, r.productname, r.ean, r.attributes) for r in rows] == [
        (1, 10, "K-1", "Apfel", "2", "Sol, Polen"), (1, 20, "K-1", "Apfel", "2", None), (1, 40, "P101", "Birne", None, None),
        (2, 10, "K-1", "Apfel", "2", None)]
    assert {r.pricelist for r in rows} == {Decimal("1.000000")}


def test_goods_of_one_partner_day_are_summed(tables):
    rows = orders.order_goods_lines.on_tables(tables, mode="partner_day").orderBy("position").collect()
    assert [(r.position, r.productvalue, r.attributes, int(r.qtyentered)) for r in rows] == [
        (10, "K-1", "Sol, Polen", 5), (20, "K-1", None, 10), (30, "P101", None, 5)]


def test_packaging_is_linked_once_and_only_of_its_category(tables):
    rows = orders.order_packaging_lines.on_tables(tables).collect()
    assert [(r.c_order_id, r.line, r.productvalue) for r in rows] == [(1, 900, "P500")]


@pytest.mark.parametrize(("warehouse", "goods", "packaging"), [(9, 1, 1), (8, 0, 0)])
def test_a_warehouse_prints_what_it_manufactures(tables, warehouse, goods, packaging):
    assert orders.order_goods_lines.on_tables(tables, warehouse_id=warehouse).count() == goods
    assert orders.order_packaging_lines.on_tables(tables, warehouse_id=warehouse).count() == packaging


def test_header_description_note_and_organisation_blocks(tables):
    heads = {r.c_order_id: r for r in orders.order_headers.on_tables(tables).collect()}
    assert (heads[3].status_stamp, heads[1].c_bpartner_location_id, heads[1].org_name) == ("draft", 1, "Org")
    texts = {r.c_order_id: r for r in orders.order_descriptions.on_tables(tables).collect()}
    assert (texts[1].contact_name, texts[1].promised_at, texts[2].contact_name) == ("Muster", "01.03.2024 08:00", "")
    notes = {r.c_order_id: r.documentnote for r in orders.document_notes.on_tables(tables).collect()}
    assert notes == {1: None, 2: "Note", 3: None, 4: None}
    block = orders.org_contact_blocks.on_tables(tables).first()
    assert (block.name, block.address, block.phone) == ("Org", "Weg 1", None)
    assert orders.org_footers.on_tables(tables).first().address_line == "Laden , Weg 1, 123, Ort"
    assert orders.address_blocks(tables).first().address_block == "Laden"


def test_requested_documents_hold_the_lines_of_their_sections(spark, tiny):
    tables = ErpTables(spark, tiny)
    record = orders.checkup_records(tables).where("reportdocumenttype = 'WH' AND m_warehouse_id IS NOT NULL").orderBy(
        RECORD).first()
    day = record.datepromised.date()
    requests = spark.createDataFrame(
        [(record[RECORD], None, None, None), (None, record.c_bpartner_id, day, None), (None, None, None, None),
         (None, record.c_bpartner_id, day, record.m_warehouse_id), (None, record.c_bpartner_id, day, None),
         (None, record.c_bpartner_id, day, -1), (-1, None, None, None)],
        "record_id long, c_bpartner_id long, day date, m_warehouse_id long")
    docs = {(r.record_id is None, r.m_warehouse_id): r for r in orders.requested_checkups(tables, requests).collect()}
    assert set(docs) == {(False, None), (True, None), (True, record.m_warehouse_id), (True, -1)}

    def expected(job, name, where):
        rows = job.on_tables(tables).where(where).orderBy("position").collect()
        return [(r.position, r.productvalue, r.productname, r[name], r.qtyenteredtu) for r in rows]

    one, partner_day = F.col(RECORD) == record[RECORD], (F.col("c_bpartner_id") == record.c_bpartner_id) & (F.col("day") == F.lit(day))
    in_warehouse = partner_day & (F.col("m_warehouse_id") == record.m_warehouse_id)
    for key, goods, packaging, where in [
            ((False, None), checkup.checkup_goods_by_record, checkup.checkup_packaging_by_record, one),
            ((True, None), checkup.checkup_goods_by_partner_day, checkup.checkup_packaging_by_partner_day, partner_day),
            ((True, record.m_warehouse_id), checkup.checkup_goods_by_partner_day_warehouse, None, in_warehouse)]:
        assert [tuple(r) for r in docs[key].goods] == expected(goods, "qtyentered", where)
        if packaging is not None:
            assert [tuple(r) for r in docs[key].packaging] == expected(packaging, "qtyordered", where)
    assert docs[True, -1].goods == [] and docs[True, -1].packaging == []
    assert docs[False, None].contact == record.contact and docs[True, None].contact is None
