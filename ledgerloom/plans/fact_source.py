"""Where a report's facts come from: the raw ledger, or a maintained fact table.

Reading the ledger costs a de-duplication shuffle per report (and, for
enriched keys, the whole enrichment).  A maintained fact table already holds
one enriched row per posting, partitioned by accounting month, so a report
over it is a pruned scan plus its own aggregation; date slices also prune
whole months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.accounting_facts import fact_view
from ledgerloom.plans.store import FactStore
from ledgerloom.schemas import FACT_ACCT
from ledgerloom.sources.tables import ErpTables, ledger


def postings(tables: ErpTables, columns: list[str], where: Column | None = None, store_root: str | None = None,
             days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Distinct postings with the ledger columns a report needs.

    ``days`` (first, last-exclusive) limits the accounting dates; on a fact
    table it also prunes month partitions.
    """
    day_filter = None
    if days is not None:
        lo = F.lit(dt.datetime.combine(days[0], dt.time())).cast("timestamp_ntz")
        hi = F.lit(dt.datetime.combine(days[1], dt.time())).cast("timestamp_ntz")
        day_filter = (F.col("dateacct") >= lo) & (F.col("dateacct") < hi)
    cond = day_filter if where is None else (where if day_filter is None else where & day_filter)
    if store_root is None:
        return ledger(tables, columns, where=cond)
    facts = FactStore(tables.spark, store_root).facts()
    if days is not None:
        first = days[0].year * 100 + days[0].month
        last_day = days[1] - dt.timedelta(days=1)
        facts = facts.where(F.col("acct_month").between(first, last_day.year * 100 + last_day.month))
    if cond is not None:
        facts = facts.where(cond)
    return facts.select(*dict.fromkeys(["fact_acct_id", *columns]))


def enriched(tables: ErpTables, columns: list[str], store_root: str | None = None) -> DataFrame:
    """Enriched fact columns (decoded, defaulted and enriched keys, status key)."""
    if store_root is None:
        ledger_names = {f.name for f in FACT_ACCT.fields}
        return fact_view(tables, ledger_columns=[c for c in columns if c in ledger_names]).select(*columns)
    return FactStore(tables.spark, store_root).facts().select(*columns)
