"""Checks of the accounting facts: what a maintained fact table got wrong, and which payments stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.cube import DIFF
from ledgerloom.operators.facts import ALLOCATION, BANK_STATEMENT, FACT_OUTPUT_COLUMNS, PAYMENT, PLACEHOLDER_ID
from ledgerloom.plans.accounting_facts import accounting_facts
from ledgerloom.plans.fact_source import enriched
from ledgerloom.sources.tables import ErpTables, erp_job


def fact_drift(tables: ErpTables, stored: DataFrame) -> DataFrame:
    """Every value of the ``stored`` facts that a full build from today's ledger would change.

    One row per fact and column: ``fact_acct_id``, ``column_name`` and both values
    as text.  Null equals null only.  A fact that only one side holds is listed with each of its
    values, null on the other side.  Nothing is written.
    """
    columns = [c for c in FACT_OUTPUT_COLUMNS if c != "fact_acct_id"]
    sides = [df.select("fact_acct_id", F.struct(*columns).alias(side))
             for side, df in (("stored", stored), ("current", accounting_facts(tables)))]
    both = sides[0].join(sides[1], "fact_acct_id", "full").where(~F.col("stored").eqNullSafe(F.col("current")))
    values = [F.struct(F.lit(c).alias("column_name"), F.col(f"stored.{c}").cast("string").alias("stored"),
                       F.col(f"current.{c}").cast("string").alias("current")) for c in columns]
    differing = both.select("fact_acct_id", F.explode(F.array(*values)).alias("v")).select("fact_acct_id", "v.*")
    return differing.where(~F.col("stored").eqNullSafe(F.col("current")))


@erp_job
def reconcile_payments_with_bank(tables: ErpTables, store_root: str | None = None) -> DataFrame:
    """What each payment leaves open per account, split by the kind of document that posted it.

    ``open_balance`` is credit minus debit over all facts of the payment on
    that account; accounts where it is exactly 0 are left out.  The other balances count
    one kind of document each and are null without any: a null
    ``bank_balance`` means that no bank statement has posted the payment there.
    """
    facts = enriched(tables, ["fact_acct_id", "c_payment_id", "account_id", "ad_table_id", "amtacctcr", "amtacctdr"], store_root)
    moved = F.col("amtacctcr") - F.col("amtacctdr")
    kinds = {"payment_balance": PAYMENT, "allocation_balance": ALLOCATION, "bank_balance": BANK_STATEMENT}
    sums = [F.sum(F.when(F.col("ad_table_id") == tables.types[kind], moved)).cast(DIFF).alias(name) for name, kind in kinds.items()]
    return (facts.where(F.col("c_payment_id") != PLACEHOLDER_ID).groupBy("c_payment_id", "account_id")
            .agg(*sums, F.sum(moved).cast(DIFF).alias("open_balance")).where("open_balance != 0"))
