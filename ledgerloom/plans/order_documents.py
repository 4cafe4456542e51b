"""Order and check-up documents: headers, descriptions, addresses, goods and packaging sections.

Every job covers all orders, records or requests in one pass.  Goods sections
keep completed sales lines outside the packaging category; packaging sections
follow order lines to their packaging line and count every packaging line
once.  Without a packaging category both are empty: the category decides what
is goods and what is packaging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import formatting as fmt
from ledgerloom.functions.calendar import accounting_day
from ledgerloom.functions.labels import contact_line, contact_name, member_label, status_stamp
from ledgerloom.operators.checkup import (
    GOODS, GOODS_GROUP_KEYS, GOODS_PRINT_ORDER, PACKAGING, PACKAGING_GROUP_KEYS, PACKAGING_PRINT_ORDER, RECORD,
    WAREHOUSE_RECORD, consolidate, number_rows,
)
from ledgerloom.operators.documents import (
    attribute_text, chosen_attributes, footer_lines, letterheads, org_contact_blocks as contact_blocks, preferred_billing_location,
)
from ledgerloom.operators.orders import partner_product_terms, planned_in, select_documents, setting
from ledgerloom.plans.checkup_reports import (
    SUM_TYPE, checkup_goods_by_record, checkup_headers, checkup_packaging_by_record, consolidated_goods,
    consolidated_packaging, listed_goods, listed_packaging,
)
from ledgerloom.sources.tables import ErpTables, erp_job

PACKAGING_CATEGORY_NAME = "Packmittel"
COMPLETED = "CO"
STATUS_LIST = 131
GOODS_OUT = ["line", "productvalue", "productname", "ean", "attributes", "uomsymbol", "pricelist", "priceactual",
             "capacity", "container", "qtyentered", "qtyenteredtu"]
PACKAGING_OUT = ["line", "productvalue", "productname", "ean", "uomsymbol", "pricelist", "priceactual",
                 "qtyordered", "qtyenteredtu"]
REQUEST = ["record_id", "c_bpartner_id", "day", "m_warehouse_id"]


def completed_lines(tables: ErpTables) -> DataFrame:
    """Lines of completed sales orders with the order's partner and promised day."""
    orders = tables.c_order.where((F.col("docstatus") == COMPLETED) & (F.col("issotrx") != "N"))
    return orders.select("c_order_id", F.col("c_bpartner_id").alias("order_partner_id"),
                         accounting_day("datepromised").alias("day"), F.explode("lines").alias("l")).select(
        "c_order_id", "order_partner_id", "day", "l.*")


def packaging_category(tables: ErpTables, category_id: int | None = None) -> Column:
    """The packaging category id: the given one, else that of the only category named ``Packmittel``.

    Without such a category it is null, and no line counts as goods or packaging.
    """
    if category_id is not None:
        return F.lit(category_id).cast("bigint")
    categories = tables.m_product.select(F.col("category_name").alias("name"), F.col("m_product_category_id").alias("value"))
    return setting(categories.distinct(), PACKAGING_CATEGORY_NAME)


def own_product_terms(tables: ErpTables) -> DataFrame:
    """The partners' own product numbers, names and barcodes, one entry per partner and product.

    Of several entries the one with a number, then a name, then a barcode wins; ties go to the lowest values.
    """
    terms = ["productno", "productname", "upc"]
    entries = tables.c_bpartner_detail.select("c_bpartner_id", F.explode("products").alias("t")).select(
        "c_bpartner_id", "t.*")
    best = F.min(F.struct(*[F.col(c).isNull().alias(f"no_{c}") for c in terms], *terms)).alias("t")
    return entries.groupBy("c_bpartner_id", "m_product_id").agg(best).select(
        "c_bpartner_id", "m_product_id", *[f"t.{c}" for c in terms])


def _printable(lines: DataFrame, tables: ErpTables, category: Column) -> DataFrame:
    """Lines whose product passes the ``category`` test, with product terms and the order's partner."""
    products = tables.m_product.where(category).select("m_product_id")
    kept = lines.join(products, "m_product_id", "left_semi")
    return partner_product_terms(kept, tables.m_product, own_product_terms(tables)).drop("c_bpartner_id") \
        .withColumnRenamed("order_partner_id", "c_bpartner_id")


def completed_goods(tables: ErpTables, category_id: int | None = None, warehouse_id: int | None = None) -> DataFrame:
    """Goods lines of completed sales orders, with a warehouse only those manufactured there.

    A product without a category is neither goods nor packaging.  Prices and
    capacity are rounded to 3 places so that equal values consolidate.
    """
    lines = completed_lines(tables).where(planned_in(F.col("plans"), warehouse_id))
    goods = _printable(lines, tables, F.col("m_product_category_id") != packaging_category(tables, category_id))
    rounded = {c: F.round(c, 3).cast("decimal(24,6)") for c in ("pricelist", "priceactual", "capacity")}
    return goods.withColumns({**rounded, "attributes": chosen_attributes(F.col("attributes"))})


def linked_packaging(tables: ErpTables, category_id: int | None = None, warehouse_id: int | None = None) -> DataFrame:
    """Packaging lines that completed order lines point to, each once.

    With a warehouse, the product of the pointing line must be manufactured there.
    """
    lines = completed_lines(tables)
    pointing = lines.where(planned_in(F.col("plans"), warehouse_id)).select(
        F.col("c_packingmaterial_orderline_id").alias("c_orderline_id"))
    return _printable(lines.join(pointing, "c_orderline_id", "left_semi"), tables,
                      F.col("m_product_category_id") == packaging_category(tables, category_id))


def _section(lines: DataFrame, mode: str, columns: list[str], print_order: list[str], keys: list[str],
             sums: list[str]) -> DataFrame:
    if mode == "list":
        rows = number_rows(lines, ["c_order_id"], ["line", *print_order, "c_orderline_id"])
        return rows.select("c_order_id", "position", *columns)
    if mode != "partner_day":
        raise ValueError(f"unknown mode {mode!r}")
    document = ["c_bpartner_id", "day"]
    rows = number_rows(consolidate(lines, document, keys, sums), document, print_order, step=10)
    return rows.select(*document, "position", *[c for c in columns if c != "line"])


@erp_job
def order_goods_lines(tables: ErpTables, mode: str = "list", category_id: int | None = None,
                      warehouse_id: int | None = None) -> DataFrame:
    """Goods section of every order (``list``) or every partner and promised day (``partner_day``)."""
    return _section(completed_goods(tables, category_id, warehouse_id), mode, GOODS_OUT, GOODS_PRINT_ORDER,
                    GOODS_GROUP_KEYS, ["qtyentered", "qtyenteredtu"])


@erp_job
def order_packaging_lines(tables: ErpTables, mode: str = "list", category_id: int | None = None,
                          warehouse_id: int | None = None) -> DataFrame:
    """Packaging section of every order (``list``) or every partner and promised day (``partner_day``)."""
    return _section(linked_packaging(tables, category_id, warehouse_id), mode, PACKAGING_OUT, PACKAGING_PRINT_ORDER,
                    PACKAGING_GROUP_KEYS, ["qtyordered", "qtyenteredtu"])


def partner_locations(tables: ErpTables) -> DataFrame:
    """Every partner's locations, one per row."""
    return tables.c_bpartner_detail.select("c_bpartner_id", F.explode("locations").alias("l")).select(
        "c_bpartner_id", "l.*")


def org_locations(tables: ErpTables) -> DataFrame:
    """Locations that carry an address, for letterheads and sender lines."""
    return partner_locations(tables).where(F.col("c_location_id").isNotNull())


@erp_job
def order_headers(tables: ErpTables) -> DataFrame:
    """Header of every order: organisation, partner, billing location, print name, status and stamp.

    Drafts get a header too (their lines are left out of the sections).
    """
    partners = tables.c_bpartner.select("c_bpartner_id",
                                        member_label(F.col("name"), "_", F.col("value")).alias("partner_label"))
    billing = preferred_billing_location(partner_locations(tables)).select("c_bpartner_id", "c_bpartner_location_id")
    orgs = tables.ad_org.select("ad_org_id", F.col("name").alias("org_name"))
    out = (tables.c_order.join(partners, "c_bpartner_id", "left").join(billing, "c_bpartner_id", "left")
           .join(orgs, "ad_org_id", "left"))
    return out.select("c_order_id", "documentno", "ad_org_id", "org_name", "c_bpartner_id", "partner_label",
                      "c_bpartner_location_id", "printname", "datepromised", "docstatus",
                      status_stamp("docstatus").alias("status_stamp"))


def _billing_contact() -> Column:
    return contact_name("contact_greeting", "contact_title", "contact_firstname", "contact_lastname")


@erp_job
def order_descriptions(tables: ErpTables) -> DataFrame:
    """Description block of every order: reference, billing contact, hand-over place and preparation time."""
    return tables.c_order.select(
        "c_order_id", "documentno", "poreference", _billing_contact().alias("contact_name"), "contact_phone",
        "contact_fax", "handover_location", fmt.display_time("preparationdate", fmt.DAY_TIME).alias("prepared_at"),
        fmt.display_time("datepromised", fmt.DAY_TIME).alias("promised_at"))


@erp_job
def document_notes(tables: ErpTables) -> DataFrame:
    """The standard note of each order's document type; an empty note counts as none."""
    return tables.c_order.select("c_order_id", "documentno", "printname",
                                 F.nullif(F.trim("documentnote"), F.lit("")).alias("documentnote"))


def checkup_records(tables: ErpTables) -> DataFrame:
    """Every check-up record with its order's header and description fields."""
    return tables.c_order.select(
        "c_order_id", "documentno", "poreference", "ad_org_id", "c_bpartner_id", "datepromised", "preparationdate",
        status_stamp("docstatus").alias("status_stamp"),
        contact_line(_billing_contact(), "contact_phone").alias("contact"), "contact_fax", "handover_location",
        F.explode("records").alias("r")).select("*", "r.*").drop("r")


@erp_job
def checkup_descriptions(tables: ErpTables) -> DataFrame:
    """Description block of every check-up record, the report type labelled from its reference list."""
    types = (tables.ad_ref_list.where(F.col("value").isin("WH", "CU") & (F.col("ad_reference_id") != STATUS_LIST))
             .groupBy(F.col("value").alias("reportdocumenttype")).agg(F.min("name").alias("report_type_label")))
    out = checkup_records(tables).join(F.broadcast(types), "reportdocumenttype", "left")
    return out.select(RECORD, "reportdocumenttype", "report_type_label", "c_order_id", "documentno", "poreference",
                      "contact", "contact_fax", "handover_location", "m_warehouse_id", "warehouse_name", "plantname",
                      fmt.display_time("preparationdate", fmt.DAY_TIME).alias("prepared_at"),
                      fmt.display_time("datepromised", fmt.DAY_TIME).alias("promised_at"))


def address_blocks(tables: ErpTables) -> DataFrame:
    """Every partner's name lines, street and town, absent parts left out."""
    billing = preferred_billing_location(partner_locations(tables)).select("c_bpartner_id", "address1", "postal", "city")
    parts = [F.trim("name"), F.trim("name2"), F.trim("address1"), F.trim(F.concat_ws(" ", "postal", "city"))]
    return tables.c_bpartner.join(billing, "c_bpartner_id", "left").select(
        "c_bpartner_id", F.concat_ws("\n", *[F.nullif(p, F.lit("")) for p in parts]).alias("address_block"))


@erp_job
def partner_address_blocks(tables: ErpTables) -> DataFrame:
    """Sender line and recipient block of every check-up record."""
    senders = org_footers.on_tables(tables).select("ad_org_id", F.col("address_line").alias("sender_line"))
    return (checkup_records(tables).join(address_blocks(tables), "c_bpartner_id", "left")
            .join(senders, "ad_org_id", "left")
            .select(RECORD, "ad_org_id", "c_bpartner_id", "sender_line", "address_block"))


@erp_job
def org_footers(tables: ErpTables) -> DataFrame:
    """Footer of every organisation: its partner's name and address, and its active bank account."""
    names = tables.c_bpartner.select("c_bpartner_id", "name")
    orgs = tables.ad_org.select("ad_org_id", "c_bpartner_id").join(names, "c_bpartner_id", "left")
    accounts = tables.c_bpartner_detail.select("c_bpartner_id", F.explode("accounts").alias("a")).select(
        "c_bpartner_id", "a.*")
    return footer_lines(orgs, org_locations(tables), accounts)


@erp_job
def org_letterheads(tables: ErpTables) -> DataFrame:
    """Letterhead of every organisation: name and preferred address."""
    return letterheads(tables.ad_org.select("ad_org_id", "c_bpartner_id", "name"), org_locations(tables))


@erp_job
def org_contact_blocks(tables: ErpTables) -> DataFrame:
    """The organisation's contact block on every order."""
    blocks = contact_blocks(tables.ad_org, org_locations(tables))
    return tables.c_order.select("c_order_id", "documentno", "ad_org_id").join(blocks, "ad_org_id", "left")


def _section_list(rows: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    """The rows of each document as one list in print order."""
    return rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))


def _or_empty(name: str, sections: DataFrame) -> Column:
    return F.coalesce(name, F.array().cast(sections.schema[name].dataType)).alias(name)


@erp_job
def checkup_documents(tables: ErpTables) -> DataFrame:
    """One nested row per check-up record: header, description, addresses, goods and packaging lines.

    A record without lines has no header and gets no document.
    """
    goods, packaging = checkup_goods_by_record.on_tables(tables), checkup_packaging_by_record.on_tables(tables)
    g = _section_list(goods, RECORD, [c for c in goods.columns if c != RECORD], "goods")
    p = _section_list(packaging, RECORD, [c for c in packaging.columns if c != RECORD], "packaging")

    def block(df: DataFrame, name: str) -> DataFrame:
        return df.select(RECORD, F.struct(*[c for c in df.columns if c != RECORD]).alias(name))

    docs = (block(checkup_headers.on_tables(tables), "header")
            .join(block(checkup_descriptions.on_tables(tables), "description"), RECORD, "left")
            .join(block(partner_address_blocks.on_tables(tables), "address"), RECORD, "left")
            .join(g, RECORD, "left").join(p, RECORD, "left"))
    return docs.select(RECORD, "header", "description", "address", _or_empty("goods", g), _or_empty("packaging", p))


def requested_checkups(tables: ErpTables, requests: DataFrame) -> DataFrame:
    """The check-up document of every request.

    A request names a record (``record_id``), or a partner and promised
    ``day``: then all of the partner's warehouse records of that day print as
    one document, consolidated.  With ``m_warehouse_id`` the sections hold only
    lines of that warehouse's records.  The header comes from the lowest
    record selected; a request that selects none gets no document.  Contact
    and hand-over place belong to one order, so only record requests show them.
    """
    # The text key names the request in every join, whichever of its columns are NULL.
    asked = requests.select(*REQUEST).distinct().withColumn("request_id", F.to_json(F.struct(*REQUEST)))
    wanted = asked.select("request_id", "record_id", "c_bpartner_id", F.col("day").alias("datepromised"),
                          F.col("m_warehouse_id").alias("_warehouse"), F.col("record_id").isNotNull().alias("_listed"))
    fields = [RECORD, "documentno", "status_stamp", "datepromised", "c_bpartner_id", "contact", "handover_location"]
    heads = (select_documents(checkup_records(tables), wanted, RECORD, WAREHOUSE_RECORD)
             .groupBy("request_id").agg(F.min_by(F.struct(*fields), RECORD).alias("h"))
             .join(address_blocks(tables).select(F.col("c_bpartner_id").alias("_bp"), "address_block"),
                   F.col("h.c_bpartner_id") == F.col("_bp"), "left"))

    lines = select_documents(tables.checkup_line, wanted, RECORD, WAREHOUSE_RECORD, ["_warehouse", "_listed"]).where(
        F.col("_warehouse").isNull() | ((F.col("m_warehouse_id") == F.col("_warehouse"))
                                        & (F.col("reportdocumenttype") == WAREHOUSE_RECORD)))

    def section(line_type: str, listed, consolidated, sums: list[str], name: str) -> DataFrame:
        columns = ["position", "productvalue", "productname", *sums]
        of_type = lines.where(F.col("linetype") == line_type)
        rows = listed(of_type.where("_listed"), ["request_id"]).select("request_id", *columns).unionByName(
            consolidated(of_type.where("NOT _listed"), ["request_id"]).select("request_id", *columns))
        return _section_list(rows.withColumns({c: F.col(c).cast(SUM_TYPE) for c in sums}), "request_id", columns, name)

    g = section(GOODS, listed_goods, consolidated_goods, ["qtyentered", "qtyenteredtu"], "goods")
    p = section(PACKAGING, listed_packaging, consolidated_packaging, ["qtyordered", "qtyenteredtu"], "packaging")
    docs = asked.join(heads, "request_id").join(g, "request_id", "left").join(p, "request_id", "left")
    one_record = F.col("record_id").isNotNull()
    return docs.select(
        "record_id", "c_bpartner_id", F.coalesce("day", accounting_day("h.datepromised")).alias("day"),
        "m_warehouse_id", f"h.{RECORD}", "h.documentno", "h.status_stamp", "address_block",
        F.when(one_record, F.col("h.contact")).alias("contact"),
        F.when(one_record, F.col("h.handover_location")).alias("handover_location"),
        _or_empty("goods", g), _or_empty("packaging", p))


@erp_job
def order_attribute_text(tables: ErpTables) -> DataFrame:
    """Brand and origin of every order line as one text; lines without either are left out."""
    lines = tables.c_order.select(F.explode("lines").alias("l")).select("l.c_orderline_id", F.explode("l.attributes").alias("a"))
    return attribute_text(lines.select("c_orderline_id", "a.at_value", "a.ai_value"), "c_orderline_id")
