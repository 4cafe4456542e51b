"""Numbering rows in order over several tasks."""

from __future__ import annotations

import pytest

from ledgerloom.operators.ordering import number_rows, running_totals


def test_rows_are_numbered_within_their_group(spark):
    rows = [(None if i % 7 == 0 else "busy" if i % 3 else "b", (i * 37) % 100) for i in range(100)]
    df = spark.createDataFrame(rows, "kind string, n int").repartition(5)
    got = {(r.kind, r.n): (r.position, r.group_rows) for r in number_rows(df, ["kind"], ["n"]).collect()}
    for kind in (None, "busy", "b"):
        members = sorted(n for k, n in rows if k == kind)
        assert [got[kind, n] for n in members] == [(i, len(members)) for i in range(len(members))]


def test_numbering_without_groups_repeats_and_no_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (None,), (3,)], "n int")
    got = sorted((r.position, r.n, r.group_rows) for r in number_rows(df, [], ["n"]).collect())
    assert got == [(0, None, 4), (1, 1, 4), (2, 3, 4), (3, 3, 4)]
    assert number_rows(df.limit(0), ["n"], []).count() == 0


@pytest.mark.parametrize("partitions", ["1", "3", "40"])
def test_running_totals_are_the_same_for_any_number_of_ranges(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = [(None if i % 9 == 0 else "busy" if i % 5 else "b", (i * 37) % 200, None if i % 11 == 0 else i - 90) for i in range(200)]
    df = spark.createDataFrame(rows, "kind string, n int, amount int").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.kind, r.n): (r.position, r.total) for r in running_totals(df, ["kind"], ["n"], "amount").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want, count, total = {}, {}, {}
    for kind, n, amount in sorted(rows, key=lambda r: r[1]):
        count[kind], total[kind] = count.get(kind, 0) + 1, total.get(kind, 0) + (amount or 0)
        want[kind, n] = (count[kind], total[kind])
    assert got == want
