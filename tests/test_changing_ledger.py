"""Refreshes and stream loads over a ledger that changes after the store was started."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.facts import FACT_OUTPUT_COLUMNS
from ledgerloom.plans import dimension_tables as dims
from ledgerloom.plans.accounting_facts import accounting_facts
from ledgerloom.plans.store import FactStore
from ledgerloom.session import new_work_dir
from ledgerloom.sources.tables import ErpTables
from ledgerloom.streaming.fact_stream import load_new_postings
from tests.oracle import rows_of_spark


class Replaced(ErpTables):
    """The extract with some tables replaced."""

    def __init__(self, spark, root, **tables):
        super().__init__(spark, root)
        for name, table in tables.items():
            setattr(self, name, table)


def store_of(spark, label):
    return FactStore(spark, new_work_dir(spark, label))


def facts_of(df):
    return rows_of_spark(df.select(*FACT_OUTPUT_COLUMNS))


def test_retried_stream_batch_completes_the_load_state(spark, tiny, monkeypatch):
    tables, store = ErpTables(spark, tiny), store_of(spark, "retry")
    postings = tables.fact_acct.limit(200)
    with monkeypatch.context() as patch:
        patch.setattr(FactStore, "append_state", lambda *_: (_ for _ in ()).throw(OSError("interrupted")))
        with pytest.raises(OSError):
            load_new_postings(tables, store, postings)
    load_new_postings(tables, store, postings)
    load_new_postings(tables, store, postings)
    ids = sorted(r[0] for r in store.facts().select("fact_acct_id").collect())
    assert ids == sorted(r[0] for r in store.state().select("fact_acct_id").collect()) and len(ids) == len(set(ids))


def test_stream_recognises_loaded_postings_by_id(spark, tiny, monkeypatch):
    tables, store = ErpTables(spark, tiny), store_of(spark, "replay")
    first, second = tables.fact_acct.where("fact_acct_id % 2 = 0"), tables.fact_acct.where("fact_acct_id % 2 = 1")
    load_new_postings(tables, store, first)
    with monkeypatch.context() as patch:  # postings of every month, without a look at the facts
        patch.setattr(FactStore, "facts", lambda _: (_ for _ in ()).throw(AssertionError("fact table read")))
        assert load_new_postings(tables, store, second) == second.select("fact_acct_id").distinct().count()
        assert load_new_postings(tables, store, tables.fact_acct) == 0
    assert facts_of(store.facts()) == facts_of(accounting_facts(tables))


def test_every_document_key_of_a_fact_has_a_member(spark, sf001):
    facts = accounting_facts(ErpTables(spark, sf001))
    for key, members in {"c_payment_id": dims.payment_dimension, "c_invoiceline_id": dims.invoice_line_dimension}.items():
        table = members(spark, sf001)
        assert table.count() == table.select(key).distinct().count()
        assert facts.where(F.col(key).isNotNull()).join(table, key, "left_anti").isEmpty()
