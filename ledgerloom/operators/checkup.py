"""Order check-up sections: listing, consolidation and numbering of lines.

A check-up document is either one record (an order, or an order's lines of
one warehouse) or a request for all of a partner's warehouse records of one
promised day.  Every operator here works on all documents at once: a document
key is part of every grouping and window partition, so the work is spread
over documents, and windows only ever sort the lines of one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import accounting_day
from ledgerloom.session import ensure_context_checkpoint

RECORD = "c_order_mfgwarehouse_report_id"
GOODS = "G"
PACKAGING = "P"
WAREHOUSE_RECORD = "WH"

# Goods are consolidated per product number, attributes, prices, unit and packing.
GOODS_GROUP_KEYS = ["productvalue", "attributes", "pricelist", "priceactual", "uomsymbol", "capacity", "container"]
# Printed order of consolidated goods.
GOODS_PRINT_ORDER = ["productname", "attributes", "uomsymbol", "pricelist", "priceactual", "container",
                     "capacity", "productvalue"]
# Printed order of listed goods of one record (remaining columns break ties).
RECORD_GOODS_ORDER = ["line", "productname", "attributes", "uomsymbol", "pricelist", "priceactual", "container",
                      "capacity", "productvalue", "ean", "qtyentered", "qtyenteredtu"]
# Packaging lines are de-duplicated on these columns (the prepared view repeats them).
PACKAGING_COLUMNS = ["line", "productvalue", "productname", "ean", "pricelist", "priceactual", "qtyenteredtu",
                     "qtyordered", "uomsymbol"]
RECORD_PACKAGING_ORDER = ["line", "productname", "uomsymbol", "pricelist", "priceactual", "productvalue", "ean",
                          "qtyordered", "qtyenteredtu"]
PACKAGING_GROUP_KEYS = ["productvalue", "pricelist", "priceactual", "uomsymbol"]
PACKAGING_PRINT_ORDER = ["productname", "uomsymbol", "pricelist", "priceactual", "productvalue"]


def ascending(cols: Sequence[str]) -> list[Column]:
    """Ascending, NULLs last; text compares in binary (code point) order."""
    return [F.col(c).asc_nulls_last() for c in cols]


def number_rows(df: DataFrame, document: Sequence[str], order: Sequence[str], step: int = 1,
                name: str = "position") -> DataFrame:
    """Number the rows of each document 1, 2, 3 (or 10, 20, 30 with ``step=10``)."""
    w = Window.partitionBy(*document).orderBy(*ascending(order))
    return df.withColumn(name, (F.row_number().over(w) * step).cast("int"))


def partner_day_lines(lines: DataFrame, with_warehouse: bool = False) -> DataFrame:
    """Warehouse-record lines keyed by their partner-day request (and warehouse).

    Only ``WH`` records take part; lines without a warehouse belong to no
    warehouse request.
    """
    out = lines.where(F.col("reportdocumenttype") == WAREHOUSE_RECORD).withColumn(
        "day", accounting_day("datepromised"))
    if with_warehouse:
        out = out.where(F.col("m_warehouse_id").isNotNull())
    return out


def name_and_barcode() -> Column:
    """The greatest name in binary order and the greatest barcode among rows with that name."""
    return F.max(F.struct(F.col("productname"), F.col("ean"))).alias("_name")


def consolidate(lines: DataFrame, document: Sequence[str], keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Sum quantities per document and group key; NULL keys match NULL keys.

    Grouping (unlike joining) treats NULLs as equal, so a missing container or
    capacity forms its own group.  Hot partners are absorbed by the map-side
    partial aggregate.
    """
    return (lines.groupBy(*document, *keys)
            .agg(*[F.sum(c).alias(c) for c in sums], name_and_barcode())
            .select(*document, *keys, *sums, F.col("_name.productname").alias("productname"),
                    F.col("_name.ean").alias("ean")))


def consecutive_runs(lines: DataFrame, document: Sequence[str], order: Sequence[str], keys: Sequence[str],
                     sums: Sequence[str]) -> DataFrame:
    """Group runs of consecutive rows with equal keys, in print order.

    A new run starts where any key differs (NULL-safe) from the previous row
    of the document; the run number counts the starts.  Name and barcode
    come from the run's last row.  One key can form several runs when rows
    of other keys sort between them.

    The scan is distributed even when one document holds a large share of
    the rows: lines are range-partitioned in print order into slices, runs
    are numbered inside each slice, and a small per-slice summary (first and
    last key, number of starts) carries the run count and the previous
    row's key across slice boundaries.
    """
    document, keys = list(document), list(keys)
    sort_cols = [*document, *order]
    ranged = lines.repartitionByRange(*ascending(sort_cols)).withColumn("_slice", F.spark_partition_id())
    ensure_context_checkpoint(lines.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    local = Window.partitionBy(*document, "_slice").orderBy(*ascending(order))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.lag(k).over(local))
    seq = F.row_number().over(local)
    rows = (ranged.withColumn("_seq", seq)
            .withColumn("_start", F.when(same & (F.col("_seq") > 1), 0).otherwise(1)))
    key_struct = F.struct(*[F.col(k) for k in keys])
    summary = rows.groupBy(*document, "_slice").agg(
        F.min_by(key_struct, "_seq").alias("_first_key"), F.max_by(key_struct, "_seq").alias("_last_key"),
        F.sum("_start").alias("_starts"))
    chain = Window.partitionBy(*document).orderBy("_slice")
    before = chain.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary.withColumn("_continues", F.lag("_last_key").over(chain).eqNullSafe(F.col("_first_key")))
               .withColumn("_adjust", F.when(F.col("_continues"), -1).otherwise(0))
               .withColumn("_offset", F.coalesce(F.sum(F.col("_starts") + F.col("_adjust")).over(before), F.lit(0)))
               .select(*document, "_slice", "_adjust", "_offset"))
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (rows.withColumn("_local_run", F.sum("_start").over(running))
                .join(summary, [*document, "_slice"])
                .withColumn("_run", F.col("_offset") + F.col("_local_run") + F.col("_adjust")))
    order_key = F.struct(F.col("_slice"), F.col("_seq"))
    # Keys are equal (NULL-safe) within a run, so grouping by them keeps one group per run.
    return (numbered.groupBy(*document, "_run", *keys)
            .agg(*[F.sum(c).alias(c) for c in sums],
                 F.max_by(F.struct("productname", "ean"), order_key).alias("_last"))
            .select(*document, (F.col("_run") * 10).cast("int").alias("position"), *keys, *sums,
                    F.col("_last.productname").alias("productname"), F.col("_last.ean").alias("ean")))
