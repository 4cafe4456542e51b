"""Order-line operators over base order tables: requests, packing, planning, partner terms.

They take the ERP tables as DataFrames, so they serve extracts that carry
packing instructions, manufacturing plans and partner product terms.  Every
operator handles all orders at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import accounting_day

MANUFACTURING_ITEM = "PM"


def select_documents(lines: DataFrame, requests: DataFrame, id_col: str = "c_order_id",
                     require_type: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Lines of the requested documents, tagged with their ``request_id`` and the ``carry`` columns of the request.

    A request names a document id, or a partner and a promised day (then
    ``require_type``, e.g. ``WH``, restricts the document type), or neither
    (then it selects nothing).  When it names an id, the id wins.  Requests
    are a table, so any number of documents is selected with two joins.
    """
    by_id = requests.where(F.col("record_id").isNotNull()).select(
        "request_id", *carry, F.col("record_id").alias("_id"))
    by_day = requests.where(F.col("record_id").isNull() & F.col("c_bpartner_id").isNotNull()
                            & F.col("datepromised").isNotNull()).select(
        "request_id", *carry, F.col("c_bpartner_id").alias("_bp"), F.col("datepromised").alias("_day"))
    with_id = lines.join(by_id, lines[id_col] == by_id["_id"]).drop("_id")
    day_lines = lines if require_type is None else lines.where(F.col("reportdocumenttype") == require_type)
    with_day = day_lines.join(by_day, (day_lines["c_bpartner_id"] == by_day["_bp"])
                              & (accounting_day("datepromised") == by_day["_day"])).drop("_bp", "_day")
    return with_id.unionByName(with_day)


def manufactured_in(lines: DataFrame, planning: DataFrame, warehouses: DataFrame, warehouse_id: int | None,
                    product_col: str = "m_product_id") -> DataFrame:
    """With a warehouse given, keep lines whose product has an active manufacturing plan there.

    The warehouse must have a user id above 0; without a warehouse all lines
    stay.  Both tests are semi-joins, so lines are never multiplied.
    """
    if warehouse_id is None:
        return lines
    valid = warehouses.where((F.col("m_warehouse_id") == warehouse_id) & (F.col("ad_user_id") > 0))
    plans = (planning.where((F.col("m_warehouse_id") == warehouse_id) & (F.col("isactive") == "Y")
                            & (F.col("ismanufactured") == "Y"))
             .join(valid.select("m_warehouse_id"), "m_warehouse_id", "left_semi")
             .select(F.col("m_product_id").alias("_planned")))
    return lines.join(plans, lines[product_col] == plans["_planned"], "left_semi")


def planned_in(plans: Column, warehouse_id: int | None) -> Column:
    """The test of :func:`manufactured_in` for a line that carries its product's plans as a list."""
    if warehouse_id is None:
        return F.lit(True)
    return F.exists(plans, lambda p: (p["m_warehouse_id"] == warehouse_id) & (p["isactive"] == "Y")
                    & (p["ismanufactured"] == "Y") & (p["ad_user_id"] > 0))


def resolve_container(lines: DataFrame, item_products: DataFrame, items: DataFrame,
                      materials: DataFrame) -> DataFrame:
    """Capacity and container name of each line's packing instruction.

    Follows line, packing rule (``m_hu_pi_item_product_id``, giving the
    capacity), its item, then the ``PM`` items of the same version and their
    packing material.  Several ``PM`` items yield one row each, as the
    source does; a line without a rule keeps one row with NULLs.
    """
    rules = item_products.select("m_hu_pi_item_product_id", F.col("qty").alias("capacity"), "m_hu_pi_item_id")
    item = items.select(F.col("m_hu_pi_item_id").alias("_item"), F.col("m_hu_pi_version_id").alias("_version"))
    pm = items.where(F.col("itemtype") == MANUFACTURING_ITEM).select(
        F.col("m_hu_pi_version_id").alias("_pm_version"), F.col("m_hu_packingmaterial_id").alias("_material"))
    mat = materials.select(F.col("m_hu_packingmaterial_id").alias("_mat"), F.col("name").alias("container"))
    out = (lines.join(rules, "m_hu_pi_item_product_id", "left")
           .join(item, F.col("m_hu_pi_item_id") == F.col("_item"), "left")
           .join(pm, F.col("_version") == F.col("_pm_version"), "left")
           .join(mat, F.col("_material") == F.col("_mat"), "left"))
    return out.drop("m_hu_pi_item_id", "_item", "_version", "_pm_version", "_material", "_mat")


def partner_product_terms(lines: DataFrame, products: DataFrame, overrides: DataFrame) -> DataFrame:
    """Product number, name and barcode: the partner's own values win, column by column."""
    prod = products.select(F.col("m_product_id").alias("_p"), F.col("value").alias("_value"),
                           F.col("name").alias("_name"), F.col("upc").alias("_upc"))
    own = overrides.select(F.col("c_bpartner_id").alias("_bp"), F.col("m_product_id").alias("_op"),
                           F.col("productno").alias("_own_no"), F.col("productname").alias("_own_name"),
                           F.col("upc").alias("_own_upc"))
    out = (lines.join(prod, lines["m_product_id"] == prod["_p"], "left")
           .join(own, (F.col("c_bpartner_id") == F.col("_bp")) & (F.col("m_product_id") == F.col("_op")), "left"))
    return out.select(*lines.columns,
                      F.coalesce("_own_no", "_value").alias("productvalue"),
                      F.coalesce("_own_name", "_name").alias("productname"),
                      F.coalesce("_own_upc", "_upc").alias("ean"))


def setting(settings: DataFrame, name: str) -> Column:
    """The setting ``name`` (of columns ``name`` and ``value``) as a whole number.

    Null if it is missing.  Two rows of that name or a value that is no number fail the query.
    """
    return settings.where(F.col("name") == name).select(F.col("value").cast("bigint")).scalar()
