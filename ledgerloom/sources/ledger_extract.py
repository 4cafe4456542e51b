"""Conform a ledger extract to the fixed posting schema and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import FACT_ACCT
from ledgerloom.session import new_work_dir
from ledgerloom.sources.tables import ErpTables, conform, erp_job, without_copies

REQUIRED_VALUES = ["fact_acct_id", "account_id", "ad_table_id", "record_id", "dateacct"]
LOAD_STATES = ("S", "P", "U")


def invalid_reason(df: DataFrame):
    """Why a posting cannot be loaded, or NULL for a valid one."""
    reason = F.lit(None).cast("string")
    for c in reversed(REQUIRED_VALUES):
        reason = F.when(F.col(c).isNull(), F.lit(f"{c} is null")).otherwise(reason)
    state = F.col("accountingfactsstatus")
    return F.when(reason.isNull() & state.isNotNull() & ~state.isin(*LOAD_STATES),
                  F.concat(F.lit("invalid load state "), state)).otherwise(reason)


def conform_ledger(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(postings, quarantine)`` of a raw extract.

    Columns are selected and cast through the posting contract (a missing one
    raises, extras are ignored); values pass unchanged.  Valid rows are
    de-duplicated - repeated deliveries are identical - and invalid rows go
    to the quarantine with a ``reason`` column.
    """
    df = conform(raw, FACT_ACCT, "fact_acct")
    df = df.withColumn("_reason", invalid_reason(df))
    postings = df.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = df.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return without_copies(postings), quarantine


@erp_job
def conform_ledger_extract(tables: ErpTables, quarantine_path: str | None = None) -> DataFrame:
    """Conformed, de-duplicated postings; invalid rows are written to a quarantine folder.

    ``quarantine_path`` defaults to a fresh folder under the checkpoint folder.
    """
    postings, quarantine = conform_ledger(tables.raw("fact_acct"))
    quarantine.write.mode("overwrite").parquet(quarantine_path or new_work_dir(tables.spark, "quarantine"))
    return postings
