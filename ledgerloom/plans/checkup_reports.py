"""Order check-up datasets for every record and every partner-day in one job.

The prepared check-up view holds one row per check-up record and order line,
goods (``G``) and packaging (``P``) together.  The printed document has a
header, a goods section and a packaging section; in partner-day mode all
warehouse records of one partner and promised day are consolidated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import formatting as fmt
from ledgerloom.functions.labels import status_stamp
from ledgerloom.operators.checkup import (
    GOODS, GOODS_GROUP_KEYS, GOODS_PRINT_ORDER, PACKAGING, PACKAGING_COLUMNS, PACKAGING_GROUP_KEYS,
    PACKAGING_PRINT_ORDER, RECORD, RECORD_GOODS_ORDER, RECORD_PACKAGING_ORDER, consecutive_runs, consolidate,
    number_rows, partner_day_lines,
)
from ledgerloom.sources.tables import ErpTables, erp_job

GOODS_COLUMNS = ["line", "productvalue", "productname", "ean", "attributes", "container", "uomsymbol",
                 "pricelist", "priceactual", "capacity", "qtyentered", "qtyenteredtu"]
CONSOLIDATED_GOODS = ["position", "productvalue", "productname", "ean", "attributes", "uomsymbol", "pricelist",
                      "priceactual", "capacity", "container", "qtyentered", "qtyenteredtu"]
SUM_TYPE = "decimal(34,6)"


def _goods(tables: ErpTables) -> DataFrame:
    return tables.checkup_line.where(F.col("linetype") == GOODS)


def _packaging(tables: ErpTables) -> DataFrame:
    return tables.checkup_line.where(F.col("linetype") == PACKAGING)


def listed_goods(goods: DataFrame, document: Sequence[str]) -> DataFrame:
    """Goods lines of each document in print order (repeats kept)."""
    rows = number_rows(goods.select(*document, *GOODS_COLUMNS), document, RECORD_GOODS_ORDER)
    return rows.select(*document, "position", *GOODS_COLUMNS)


def consolidated_goods(goods: DataFrame, document: Sequence[str]) -> DataFrame:
    """Goods of each document summed per product, attributes, price, unit and packing."""
    groups = consolidate(goods, document, GOODS_GROUP_KEYS, ["qtyentered", "qtyenteredtu"])
    numbered = number_rows(groups, document, GOODS_PRINT_ORDER, step=10)
    return numbered.select(*document, *[F.col(c).cast(SUM_TYPE).alias(c) if c.startswith("qty") else F.col(c)
                                        for c in CONSOLIDATED_GOODS])


def listed_packaging(packaging: DataFrame, document: Sequence[str]) -> DataFrame:
    """Packaging lines of each document in print order, repeats removed."""
    rows = number_rows(packaging.select(*document, *PACKAGING_COLUMNS).distinct(), document, RECORD_PACKAGING_ORDER)
    return rows.select(*document, "position", "line", "productvalue", "productname", "ean", "uomsymbol",
                       "pricelist", "priceactual", "qtyordered", "qtyenteredtu")


def consolidated_packaging(packaging: DataFrame, document: Sequence[str]) -> DataFrame:
    """Packaging of each document summed per product, price and unit.

    Line numbers are dropped before removing repeats, so equal packaging
    lines of different orders count once.
    """
    lines = packaging.select(*document, *[c for c in PACKAGING_COLUMNS if c != "line"]).distinct()
    groups = consolidate(lines, document, PACKAGING_GROUP_KEYS, ["qtyordered", "qtyenteredtu"])
    numbered = number_rows(groups, document, PACKAGING_PRINT_ORDER, step=10)
    return numbered.select(*document, "position", "productvalue", "productname", "ean", "uomsymbol", "pricelist",
                           "priceactual", F.col("qtyordered").cast(SUM_TYPE).alias("qtyordered"),
                           F.col("qtyenteredtu").cast(SUM_TYPE).alias("qtyenteredtu"))


@erp_job
def checkup_goods_by_record(tables: ErpTables) -> DataFrame:
    """Goods lines of every check-up record in print order (repeats kept)."""
    return listed_goods(_goods(tables), [RECORD])


@erp_job
def checkup_goods_display(tables: ErpTables, decimal: str = ".", grouping: str = ",") -> DataFrame:
    """Printable text of every listed goods line: prices, capacity and quantities."""
    rows = checkup_goods_by_record.on_tables(tables)

    def text(c, pattern):
        return fmt.locale_separators(fmt.display_number(c, pattern), decimal, grouping)

    return rows.select(
        RECORD, "position",
        text(fmt.nonzero_price("pricelist"), fmt.LIST_PRICE).alias("pricelist_text"),
        text("priceactual", fmt.ACTUAL_PRICE).alias("priceactual_text"),
        text("capacity", fmt.CAPACITY).alias("capacity_text"),
        text("qtyentered", fmt.QUANTITY).alias("qtyentered_text"),
        text("qtyenteredtu", fmt.QUANTITY).alias("qtyenteredtu_text"))


@erp_job
def checkup_goods_by_partner_day(tables: ErpTables) -> DataFrame:
    """Goods of all of a partner's warehouse records of one promised day, consolidated."""
    return consolidated_goods(partner_day_lines(_goods(tables)), ["c_bpartner_id", "day"])


@erp_job
def checkup_goods_by_partner_day_warehouse(tables: ErpTables) -> DataFrame:
    """Goods consolidated per partner, promised day and warehouse."""
    return consolidated_goods(partner_day_lines(_goods(tables), with_warehouse=True),
                              ["c_bpartner_id", "day", "m_warehouse_id"])


@erp_job
def checkup_goods_consecutive_runs(tables: ErpTables) -> DataFrame:
    """Partner-day goods consolidated over runs of consecutive equal keys, as printed."""
    document = ["c_bpartner_id", "day"]
    lines = partner_day_lines(_goods(tables))
    order = GOODS_PRINT_ORDER + ["qtyentered", "c_orderline_id"]
    runs = consecutive_runs(lines, document, order, GOODS_GROUP_KEYS, ["qtyentered", "qtyenteredtu"])
    return runs.select(*document, *[F.col(c).cast(SUM_TYPE).alias(c) if c.startswith("qty") else F.col(c)
                                    for c in CONSOLIDATED_GOODS])


@erp_job
def checkup_packaging_by_record(tables: ErpTables) -> DataFrame:
    """Packaging lines of every record, repeats removed, in print order."""
    return listed_packaging(_packaging(tables), [RECORD])


@erp_job
def checkup_packaging_by_partner_day(tables: ErpTables) -> DataFrame:
    """Packaging consolidated per partner and promised day across warehouse records."""
    return consolidated_packaging(partner_day_lines(_packaging(tables)), ["c_bpartner_id", "day"])


@erp_job
def checkup_line_counts(tables: ErpTables) -> DataFrame:
    """Goods lines (repeats included) and distinct packaging lines each record prints."""
    lines = tables.checkup_line
    packaging = F.when(F.col("linetype") == PACKAGING, F.struct(*PACKAGING_COLUMNS))
    return lines.groupBy(RECORD).agg(
        F.count(F.when(F.col("linetype") == GOODS, F.lit(1))).cast("bigint").alias("goods_lines"),
        F.count_distinct(packaging).cast("bigint").alias("packaging_lines"))


HEADER_COLUMNS = ["documentno", "poreference", "ad_org_id", "c_bpartner_id", "datepromised", "docstatus"]


@erp_job
def checkup_headers(tables: ErpTables) -> DataFrame:
    """One header per check-up record: its lowest order and that order's header fields.

    Two aggregations, both with map-side partial steps: header fields per
    record and order (each the lowest non-NULL value), then per record the
    fields of the lowest order.  No step holds a record's rows in one task.
    """
    lines = tables.checkup_line
    per_order = lines.groupBy(RECORD, "c_order_id").agg(
        F.max("reportdocumenttype").alias("_type"), *[F.min(c).alias(c) for c in HEADER_COLUMNS])
    heads = per_order.groupBy(RECORD).agg(
        F.max("_type").alias("reportdocumenttype"),
        F.min_by(F.struct("c_order_id", *HEADER_COLUMNS), "c_order_id").alias("_h"))
    return heads.select(RECORD, "reportdocumenttype", F.col("_h.c_order_id").alias("c_order_id"),
                        *[F.col(f"_h.{c}").alias(c) for c in HEADER_COLUMNS],
                        status_stamp(F.col("_h.docstatus")).alias("status_stamp"))
