"""Labelled facts keep every posting."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.plans.account_sheets import export_labelled_facts, labelled_facts
from ledgerloom.plans.dimension_tables import partner_dimension
from ledgerloom.sources.tables import ErpTables


def test_labelled_facts_keep_every_posting(spark, odd):
    tables = ErpTables(spark, odd)
    out = export_labelled_facts(spark, odd).cache()
    ids = tables.fact_acct.select("fact_acct_id").distinct()
    assert out.count() == ids.count() == out.select("fact_acct_id").distinct().count()
    named = tables.fact_acct.select("fact_acct_id", "c_bpartner_id").distinct().join(
        partner_dimension(spark, odd), "c_bpartner_id", "left").select("fact_acct_id", F.col("partner_label").alias("want"))
    assert out.join(named, "fact_acct_id").where("NOT (partner <=> want)").isEmpty()


def test_labelled_facts_are_shuffled_once(spark, tiny):
    plan = labelled_facts(ErpTables(spark, tiny))._jdf.queryExecution().executedPlan().toString()
    # The first branch of the plan is that of the postings.
    postings = plan[:plan.index("REPARTITION_BY_COL")]
    assert postings.count("Exchange hashpartitioning") == 1
