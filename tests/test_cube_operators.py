"""Cube operators on a handful of cells, with unknown members and empty inputs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators.cube import (
    cells, cross_totals, dense_grid, grand_total, grouping_id_of, level_subtotals, pivot_table,
)

FACTS = "g long, k long, m int, amtacctcr decimal(24,6), amtacctdr decimal(24,6)"


def _facts(spark, rows):
    return spark.createDataFrame([(g, k, m, Decimal(c), Decimal(d)) for g, k, m, c, d in rows], FACTS)


def test_unknown_members_count_only_in_all(spark):
    facts = _facts(spark, [(1, 10, 1, "5", "1"), (1, 11, 1, "2", "0"), (None, None, 2, "7", "3")])
    per = cells(facts, ["g", "k"])
    out = level_subtotals(per, [("group", "g"), ("item", "k")], labels={"group": F.lit("G"), "item": F.lit("I")},
                          include_all=True)
    got = {(r.level, r.g, r.k): (r.credit, r.postings) for r in out.collect()}
    assert got == {("item", 1, 10): (Decimal("5"), 1), ("item", 1, 11): (Decimal("2"), 1),
                   ("group", 1, None): (Decimal("7"), 2), ("all", None, None): (Decimal("14"), 3)}


def test_grand_total_exists_without_facts(spark):
    empty = cells(_facts(spark, []), ["g"])
    rows = grand_total(empty).collect()
    assert len(rows) == 1 and rows[0].credit is None


def test_cross_totals_name_their_sets(spark):
    per = cells(_facts(spark, [(1, 10, 1, "1", "0"), (2, 10, 2, "2", "0")]), ["g", "m"])
    sets = [[], ["g"], ["m"], ["g", "m"]]
    out = cross_totals(per, sets, ["g", "m"]).collect()
    by_gid = {}
    for r in out:
        by_gid.setdefault(r._gid, []).append(r)
    assert len(by_gid[grouping_id_of([], ["g", "m"])]) == 1
    assert len(by_gid[grouping_id_of(["g"], ["g", "m"])]) == 2
    assert grouping_id_of(["g", "m"], ["g", "m"]) == 0


def test_pivot_leaves_missing_members_null(spark):
    per = cells(_facts(spark, [(1, 10, 1, "5", "1"), (1, 10, 3, "1", "1")]), ["k", "m"], count=False)
    row = pivot_table(per, ["k"], "m", [1, 2, 3], F.col("credit") - F.col("debit"), ["a", "b", "c"], "t").first()
    assert (row.a, row.b, row.c, row.t) == (Decimal("4"), None, Decimal("0"), Decimal("4"))


def test_dense_grid_is_the_full_product(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "c long")
    b = spark.createDataFrame([(2024,), (2025,), (2025,)], "year int")
    assert dense_grid(a, b, "year").count() == 6


def test_level_subtotals_keep_the_all_row_without_facts(spark):
    per = cells(_facts(spark, []), ["g", "k"])
    rows = level_subtotals(per, [("group", "g"), ("item", "k")], labels={"all": F.lit("All")}).collect()
    assert [(r.level, r.label, r.credit) for r in rows] == [("all", "All", None)]
