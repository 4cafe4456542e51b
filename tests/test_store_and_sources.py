"""Fact store rewrites, ledger conforming and the streaming loader on small data."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerloom.operators.facts import FACT_OUTPUT_COLUMNS
from ledgerloom.plans.accounting_facts import accounting_facts, build_fact_table, facts_by_month
from ledgerloom.plans.store import FactStore
from ledgerloom.session import new_work_dir
from ledgerloom.sources.ledger_extract import conform_ledger
from ledgerloom.sources.tables import ErpTables, MissingColumnError
from ledgerloom.streaming.fact_stream import start_fact_stream
from tests.oracle import rows_of_spark


def test_month_rewrites_update_delete_and_drop_empty_months(spark, tiny):
    tables = ErpTables(spark, tiny)
    store = build_fact_table(tables, FactStore(spark, new_work_dir(spark, "store-test")))
    facts = store.facts()
    first_month = facts.agg(F.min("acct_month")).first()[0]
    total = facts.count()
    in_first = facts.where(F.col("acct_month") == first_month).count()
    one = facts.where(F.col("acct_month") != first_month).select("fact_acct_id", "acct_month").limit(1)
    one = one.checkpoint(eager=True)
    store.apply_fact_changes(updates=one.withColumn("docstatus", F.lit(None).cast("string")),
                             update_cols=["docstatus"])
    fid = one.first()["fact_acct_id"]
    assert store.facts().where(F.col("fact_acct_id") == fid).first()["docstatus"] is None
    store.apply_fact_changes(deletes=facts.where(F.col("acct_month") == first_month)
                             .select("fact_acct_id", "acct_month").checkpoint(eager=True))
    after = store.facts()
    assert after.count() == total - in_first
    assert after.where(F.col("acct_month") == first_month).count() == 0


def test_conform_names_missing_columns_and_quarantines(spark, tiny):
    raw = ErpTables(spark, tiny).raw("fact_acct")
    with pytest.raises(MissingColumnError, match="account_id"):
        conform_ledger(raw.drop("account_id"))
    # Made up for the test: one posting without an account and one with an unknown load state.
    bad = (raw.limit(2).withColumn("fact_acct_id", F.col("fact_acct_id") + 10**12)
           .withColumn("account_id", F.when(F.col("fact_acct_id") % 2 == 0, None).otherwise(F.col("account_id")))
           .withColumn("accountingfactsstatus", F.lit("X")).withColumn("extra", F.lit(1)))
    postings, quarantine = conform_ledger(raw.withColumn("extra", F.lit(1)).unionByName(bad))
    reasons = sorted(r.reason for r in quarantine.collect())
    assert len(reasons) == 2 and any(r.startswith("account_id") or r.startswith("invalid") for r in reasons)
    assert postings.count() == raw.select("fact_acct_id").distinct().count()
    assert "extra" not in postings.columns


def test_stream_loads_each_posting_once_across_restarts(spark, tiny):
    tables = ErpTables(spark, tiny)
    work = tempfile.mkdtemp(prefix="ledgerloom-stream-")
    arrivals, checkpoint = f"{work}/arrivals", f"{work}/checkpoint"
    store = FactStore(spark, f"{work}/store")
    raw = tables.raw("fact_acct")
    cut = F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    raw.where(F.col("created") >= cut).repartition(2).write.parquet(arrivals)
    start_fact_stream(spark, tables, arrivals, store, checkpoint, max_files_per_trigger=1).awaitTermination()
    first = store.facts().count()
    raw.where(F.col("created") < cut).write.mode("append").parquet(arrivals)
    raw.where(F.col("created") >= cut).write.mode("append").parquet(arrivals)   # a second delivery
    start_fact_stream(spark, tables, arrivals, store, checkpoint).awaitTermination()
    assert 0 < first < store.facts().count()
    assert rows_of_spark(store.facts().select(*FACT_OUTPUT_COLUMNS)) == rows_of_spark(accounting_facts(tables))


def test_rewritten_months_shuffle_their_rows_once(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.plans.store.SLICE_ROWS", 100, raising=False)
    store = FactStore(spark, new_work_dir(spark, "one-shuffle"))
    month = F.when(F.col("id") < 900, 202401).otherwise(202402)
    store.write_facts(spark.range(1000).select(
        F.col("id").alias("fact_acct_id"), F.lit(1).alias("account_id"), F.lit("DR").alias("docstatus"), month.alias("acct_month")))
    plans, write = [], DataFrameWriter.parquet

    def write_and_note(self, *args, **options):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_note)
    facts = store.facts().select("fact_acct_id", "acct_month")
    store.apply_fact_changes(
        updates=facts.where("fact_acct_id % 7 = 0").withColumn("docstatus", F.lit(None).cast("string")).checkpoint(),
        update_cols=["docstatus"], deletes=facts.where("fact_acct_id % 10 = 3").checkpoint())
    # One shuffle for the facts, one each for the updates and the deletions.
    assert plans[0].count("Exchange hashpartitioning") == 3 and "REBALANCE" not in plans[0]
    kept = {r.fact_acct_id: r.docstatus for r in store.facts().collect()}
    assert kept == {i: None if i % 7 == 0 else "DR" for i in range(1000) if i % 10 != 3}


def test_few_changes_are_brought_to_the_facts(spark, monkeypatch):
    store = FactStore(spark, new_work_dir(spark, "few-changes"))
    monkeypatch.setattr("ledgerloom.plans.store.SLICE_ROWS", 150)
    store.write_facts(spark.range(1000).select(
        F.col("id").alias("fact_acct_id"), F.lit(1).alias("account_id"), F.lit("DR").alias("docstatus"),
        (202401 + F.col("id") % 10).alias("acct_month")))
    plans, write = [], DataFrameWriter.parquet

    def write_and_note(self, *args, **options):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_note)
    facts = store.facts().select("fact_acct_id", "acct_month")
    store.apply_fact_changes(
        updates=facts.where("fact_acct_id % 3 = 0").withColumn("docstatus", F.lit(None).cast("string")).checkpoint(),
        update_cols=["docstatus"], deletes=facts.where("fact_acct_id % 10 = 3").checkpoint())
    # A few months at a time, and no fact is shuffled.
    assert len(plans) > 1 and not any("Exchange hashpartitioning" in p or "REBALANCE" in p for p in plans)
    kept = {r.fact_acct_id: r.docstatus for r in store.facts().collect()}
    assert kept == {i: None if i % 3 == 0 else "DR" for i in range(1000) if i % 10 != 3}


def test_whole_postings_are_shuffled_once_for_the_fact_table(spark, tiny):
    tables = ErpTables(spark, tiny)
    facts = facts_by_month(tables, tables.fact_acct.unionByName(tables.fact_acct.limit(50)))
    plan = facts._jdf.queryExecution().executedPlan().toString()
    outermost = plan[:plan.index("REPARTITION_BY_COL")]
    assert outermost.count("Exchange hashpartitioning(acct_month") == 1 and "SortMergeJoin" not in outermost
    assert rows_of_spark(facts.select(*FACT_OUTPUT_COLUMNS)) == rows_of_spark(accounting_facts(tables))


def test_whole_postings_are_sorted_once_for_the_fact_table(spark, tiny, monkeypatch):
    plans, write = {}, DataFrameWriter.parquet

    def write_and_note(self, path, *args, **options):
        plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_note)
    store = build_fact_table(ErpTables(spark, tiny), FactStore(spark, new_work_dir(spark, "one-sort")))
    plan = plans[store.facts_path]
    assert plan[:plan.index("REPARTITION_BY_COL")].count("Sort [") == 1
    for path in store.facts().inputFiles():
        accounts = [r.account_id for r in spark.read.parquet(path).select("account_id").coalesce(1).collect()]
        assert accounts == sorted(accounts)


def test_months_rewritten_together_fit_the_tasks(spark, monkeypatch):
    store = FactStore(spark, new_work_dir(spark, "fitting-months"))
    monkeypatch.setattr("ledgerloom.plans.store.SLICE_ROWS", 300 // spark.sparkContext.defaultParallelism)
    facts = spark.range(1000).select(
        F.col("id").alias("fact_acct_id"), F.lit(1).alias("account_id"), (202401 + F.col("id") % 10).alias("acct_month"))
    store.write_facts(facts)
    rounds, overwrite = [], FactStore._overwrite

    def overwrite_and_count(self, content, *args):
        rounds.append(content.count())
        overwrite(self, content, *args)

    monkeypatch.setattr(FactStore, "_overwrite", overwrite_and_count)
    changes = facts.where("fact_acct_id < 10").withColumn("account_id", F.lit(2)).checkpoint()
    store.apply_fact_changes(updates=changes, update_cols=["account_id"])
    assert sum(rounds) == 1000 and max(rounds) <= 300
    assert {r.fact_acct_id: r.account_id for r in store.facts().collect()} == {i: 2 if i < 10 else 1 for i in range(1000)}


def test_whole_postings_are_compared_only_after_they_came_together(spark, tiny):
    postings, _ = conform_ledger(ErpTables(spark, tiny).raw("fact_acct"))
    plan = postings._jdf.queryExecution().executedPlan().toString()
    # No hash table of whole rows in the tasks that read the ledger.
    assert "HashAggregate" not in plan and plan.count("Exchange hashpartitioning") == 1
