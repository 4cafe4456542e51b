"""Load ledger postings arriving as files into the fact table, exactly once.

The stream has no watermark and no time window: postings are keyed by id, not
by time, so a posting dated months before it arrives is loaded like any
other.  Each micro-batch is handled by ``foreachBatch``:

1. conform the batch to the posting contract and drop repeats inside it;
2. drop postings that the load state calls loaded.  The load state is kept by
   blocks of ids, and only the blocks of the batch are read, so a batch of
   new postings that are dated in many months reads none of those months;
3. note the ids about to be loaded, and drop those that the last attempt noted
   and had already written when it broke off;
4. extend the date dimension with the batch's new days;
5. decode and enrich the postings and append them to their month partitions;
6. mark them loaded.

Progress lives in the query's checkpoint; the load state is the record of what
was loaded, which makes the sink idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.calendar import accounting_day, month_key
from ledgerloom.operators.dates import link_dates, posting_days
from ledgerloom.plans.accounting_facts import fact_view, write_dates_for
from ledgerloom.plans.store import FactStore, state_block
from ledgerloom.schemas import FACT_ACCT
from ledgerloom.sources.tables import ErpTables, conform, without_copies


def load_new_postings(tables: ErpTables, store: FactStore, arrived: DataFrame) -> int:
    """Append the postings of ``arrived`` that are not loaded yet; returns how many."""
    # Together by id, as the comparison with the load state needs them.
    postings = without_copies(conform(arrived, FACT_ACCT, "fact_acct")).persist()
    try:
        state = _state_of(store, postings.select("fact_acct_id")).persist()
        new = postings.join(state.where("status = 'U'"), "fact_acct_id", "left_anti").persist()
        count = 0
        if not new.isEmpty():
            count = _append_new(tables, store, new, state)
            ids = new.select("fact_acct_id", F.lit("U").alias("status"))
            store.append_state(ids.join(state, "fact_acct_id", "left_anti"))
            store.apply_state_changes(ids.join(state, "fact_acct_id", "left_semi"))
        new.unpersist()
        state.unpersist()
        return count
    finally:
        postings.unpersist()


def _state_of(store: FactStore, ids: DataFrame) -> DataFrame:
    """Load state of the postings in ``ids`` that have one, from the blocks that hold these ids."""
    if not store.has_state():
        return ids.select("fact_acct_id", F.lit(None).cast("string").alias("status")).where(F.lit(False))
    blocks = [row[0] for row in ids.select(state_block()).distinct().collect()]
    return store.state(with_block=True).where(F.col("id_block").isin(blocks)).select("fact_acct_id", "status").join(
        ids, "fact_acct_id", "left_semi")


def _append_new(tables: ErpTables, store: FactStore, new: DataFrame, state: DataFrame) -> int:
    """Append the facts of ``new``, without those that an interrupted attempt or refresh has already written."""
    batch_ids = new.select("fact_acct_id")
    doubtful = state.where("status = 'P'").select("fact_acct_id")
    noted = store.arriving()
    if noted is not None:
        doubtful = doubtful.unionByName(noted).distinct()
    doubtful = new.join(doubtful, "fact_acct_id", "left_semi").select(
        "fact_acct_id", month_key(accounting_day("dateacct")).alias("acct_month")).persist()
    if store.has_facts() and not doubtful.isEmpty():
        months = [row[0] for row in doubtful.select("acct_month").distinct().collect()]
        written = store.facts().where(F.col("acct_month").isin(months)).select("fact_acct_id")
        new = new.join(doubtful.join(written, "fact_acct_id", "left_semi").select("fact_acct_id"), "fact_acct_id", "left_anti")
    new = new.persist()
    count = new.count()
    doubtful.unpersist()
    if count:
        store.write_arriving(batch_ids)
        write_dates_for(store, posting_days(new.select("dateacct")))
        view = (fact_view(tables, new).withColumn("accountingfactsstatus", F.lit("U"))
                .withColumn("datedimension_id", F.lit(None).cast("bigint")))
        store.append_facts(link_dates(view, store.dates()))
    new.unpersist()
    return count


def start_fact_stream(spark: SparkSession, tables: ErpTables, source_dir: str, store: FactStore,
                      checkpoint_location: str, schema=None, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the file-stream loader; ``available_now`` processes what has arrived and stops.

    ``schema`` defaults to the schema of the files already present.  A
    restart with the same ``checkpoint_location`` resumes after the last
    committed micro-batch.
    """
    schema = schema or spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arrivals = reader.parquet(source_dir)
    writer = (arrivals.writeStream.foreachBatch(lambda batch, _epoch: load_new_postings(tables, store, batch))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
