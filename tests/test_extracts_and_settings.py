"""Key ranges, extracts, settings and document types that come with the data."""

from __future__ import annotations

from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.orders import setting
from ledgerloom.plans import order_documents as orders
from ledgerloom.plans.accounting_facts import accounting_facts
from ledgerloom.plans.sql import reference_sql
from ledgerloom.schemas import CONTRACTS
from ledgerloom.sources.jdbc import even_ranges, extract_erp_tables
from ledgerloom.sources.tables import ErpTables
from tests.oracle import assert_same, duck, rows_of_spark
from tests.test_changing_ledger import Replaced


@pytest.mark.parametrize("ids", [
    range(10_000), [*range(5_000), *range(10**12, 10**12 + 5_000)], [0, *range(7 * 10**9, 7 * 10**9 + 9_999)], [5], [5] * 100])
def test_ranges_hold_similar_row_counts(ids):
    ids, calls = sorted(ids), []

    def between(low, high):
        return bisect_left(ids, high) - bisect_left(ids, low)

    def count(low, high, width):
        calls.append(low)
        starts = sorted({low + (i - low) // width * width for i in ids[bisect_left(ids, low):bisect_left(ids, high)]})
        return [(at, between(at, min(at + width, high))) for at in starts]

    ranges = even_ranges(count, ids[0], ids[-1] + 1, 8)
    assert ranges[0][0] == ids[0] and ranges[-1][1] == ids[-1] + 1
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    sizes = [between(*r) for r in ranges]
    assert sum(sizes) == len(ids) and len(calls) < 60
    if len(set(ids)) > 8:
        assert len(ranges) in (7, 8, 9) and max(sizes) <= 1.3 * len(ids) / 8


def test_extract_holds_every_table_that_jobs_read(spark, tiny, tmp_path):
    counts = {r.table_name: r.rows for r in extract_erp_tables(spark, tiny, f"{tmp_path}/extract").collect()}
    assert set(counts) == set(CONTRACTS)
    taken = ErpTables(spark, f"{tmp_path}/extract")
    assert all(counts[name] == ErpTables(spark, tiny).table(name).count() for name in counts)
    assert rows_of_spark(accounting_facts(taken)) == rows_of_spark(accounting_facts(ErpTables(spark, tiny)))
    for job in (orders.order_goods_lines, orders.org_footers, orders.checkup_descriptions):
        assert job.on_tables(taken).count() == job(spark, tiny).count()


def test_settings_fail_loudly(spark):
    settings = spark.createDataFrame([("one", "7"), ("twice", "1"), ("twice", "2"), ("text", "x")], "name string, value string")
    value = lambda name: spark.range(1).select(setting(settings, name).alias("v")).first().v
    assert (value("one"), value("missing")) == (7, None)
    for name in ("twice", "text"):
        with pytest.raises(Exception, match="MORE_THAN_ONE_ROW|TOO_MANY_ROWS|CAST_INVALID_INPUT"):
            value(name)


def test_document_types_are_read_from_the_data(spark, tiny):
    usual = ErpTables(spark, tiny)
    moved = lambda df: df.withColumn("ad_table_id", F.col("ad_table_id") + 9_000_000)
    other = Replaced(spark, tiny, fact_acct=moved(usual.fact_acct), ledger_document=moved(usual.ledger_document))
    assert rows_of_spark(accounting_facts(other.with_own_types())) == rows_of_spark(moved(accounting_facts(usual)))
    two = Replaced(spark, tiny, ledger_document=usual.ledger_document.unionByName(moved(usual.ledger_document)))
    with pytest.raises(ValueError, match="several ids"):
        two.with_own_types()


def test_attribute_text_matches_reference_sql(spark, odd):
    con = duck(odd)
    con.execute(f"CREATE VIEW c_order AS SELECT * FROM read_parquet('{odd}/c_order.parquet')")
    assert_same(orders.order_attribute_text(spark, odd), con, reference_sql("order_attribute_text"))
