"""Answer many cube questions in one job.

A request is a row that names one member of some hierarchies.  Requests that
name the same hierarchies share one aggregation, so the work depends on how many
kinds of question there are, not on how many questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.cube import WIDE
from ledgerloom.operators.facts import PLACEHOLDER_ID
from ledgerloom.plans.fact_source import postings
from ledgerloom.plans.hierarchies import account_tree, cost_centre_tree
from ledgerloom.session import new_work_dir
from ledgerloom.sources.tables import ErpTables

TREES = ("account_id", "c_activity_id")
REQUEST_KEYS = [*TREES, "c_bp_group_id", "m_product_category_id", "c_year_id"]


def request_cells(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """Credit and debit per combination of members; a missing or unknown key gives a null member."""
    facts = postings(tables, ["account_id", "c_activity_id", "c_bpartner_id", "m_product_id", "c_period_id", "amtacctcr",
                              "amtacctdr"], store_root=store_root)
    facts = facts.withColumn("c_bpartner_id", F.coalesce("c_bpartner_id", F.lit(PLACEHOLDER_ID).cast("bigint")))
    keys = ["account_id", "c_activity_id", "c_bpartner_id", "m_product_id", "c_period_id"]
    cells = facts.groupBy(*keys).agg(F.sum("amtacctcr").alias("credit"), F.sum("amtacctdr").alias("debit"))
    for members, key, group in [(tables.c_bpartner, "c_bpartner_id", "c_bp_group_id"),
                                (tables.m_product, "m_product_id", "m_product_category_id"),
                                (tables.c_period, "c_period_id", "c_year_id")]:
        cells = cells.join(members.select(key, group), key, "left")
    return cells.groupBy(*REQUEST_KEYS).agg(F.sum("credit").alias("credit"), F.sum("debit").alias("debit"))


def answer_requests(tables: ErpTables, requests: DataFrame, store_root: str | None = None) -> DataFrame:
    """``requests`` (``REQUEST_KEYS`` and any other columns) with credit, debit and balance.

    A null key restricts nothing.  A named member takes in what lies under it:
    an account or cost centre all its descendants, a group its partners, a
    category its products, a year its periods.  A fact whose own key is null or unknown lies under no
    member.  A request without facts keeps its row with null measures.
    """
    path = new_work_dir(tables.spark, "cells")
    request_cells(tables, store_root).write.parquet(path)
    cells = tables.spark.read.parquet(path)
    closures = {"account_id": account_tree(tables).closure, "c_activity_id": cost_centre_tree(tables).closure}
    named = requests.select(*[F.col(k).isNotNull().alias(k) for k in REQUEST_KEYS]).distinct().collect()  # at most 2^5 rows
    answers = None
    for kind in named:
        keys = [k for k in REQUEST_KEYS if kind[k]]
        asked = requests
        for k in REQUEST_KEYS:
            asked = asked.where(F.col(k).isNotNull() if kind[k] else F.col(k).isNull())
        answer = _answer(asked, cells, keys, closures)
        answers = answer if answers is None else answers.unionByName(answer)
    if answers is None:
        answers = requests.withColumns({c: F.lit(None) for c in ("_credit", "_debit")})
    credit, debit = F.col("_credit").cast(WIDE), F.col("_debit").cast(WIDE)
    return answers.select(*requests.columns, credit.alias("credit"), debit.alias("debit"),
                          (credit - debit).cast(WIDE).alias("balance"))


def _answer(asked: DataFrame, cells: DataFrame, keys: list[str], closures: dict[str, DataFrame]) -> DataFrame:
    """Totals of the requests that name exactly the hierarchies ``keys``."""
    def summed(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("credit").alias("credit"), F.sum("debit").alias("debit"))

    totals = summed(cells.dropna(subset=keys) if keys else cells)
    for key in [k for k in keys if k in TREES]:
        above = closures[key].join(asked.select(F.col(key).alias("ancestor_id")).distinct(), "ancestor_id", "left_semi")
        nodes = above.select(F.col("node_id").alias(key), F.col("ancestor_id").alias("_above"))
        totals = summed(totals.join(nodes, key).drop(key).withColumnRenamed("_above", key))
    if not keys:  # everything: one total
        asked, totals, keys = asked.withColumn("_all", F.lit(1)), totals.withColumn("_all", F.lit(1)), ["_all"]
    named = totals.withColumnsRenamed({k: f"_{k}" for k in [*keys, "credit", "debit"]})
    same = F.lit(True)
    for k in keys:
        same = same & (F.col(k) == F.col(f"_{k}"))
    return asked.join(named, same, "left").drop("_all", *[f"_{k}" for k in keys])
