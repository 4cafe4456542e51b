"""The maintained tables: facts by accounting month, dates, load state by id block.

Plain Parquet folders offer no UPDATE, so every change is written as a
rewrite of only the partitions it touches, with dynamic partition overwrite:
Spark writes the new partitions to its own staging folder and swaps them in
at job commit, so the job may read the partitions it replaces.  Writes go
dates first, then facts, then load state, so a call that fails midway can
simply be repeated: a repeated load replaces rows by key instead of adding
copies.  One writer at a time is assumed; readers may see a half-written call.

File layout: every write carries a ``REBALANCE`` hint on the partition
column, so adaptive execution splits a large month over several tasks and
merges small ones (no month ends up in hundreds of tiny files, none in one
huge task), and rows are sorted by account within each file, which lets
Parquet row-group statistics skip files for account filters.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import update_from

# Load state is partitioned by blocks of this many consecutive posting ids, so
# claiming or requeueing the lowest ids rewrites only the blocks holding them.
STATE_BLOCK = 1 << 20

# Whole facts that one task can sort in memory.  A month with more of them is written
# by several tasks, and one with more changes than this is shuffled to join them.
SLICE_ROWS = 500_000

# Size of a fact file that scans well.
TARGET_FILE_BYTES = 128 << 20


def state_block(id_col: str = "fact_acct_id"):
    return F.floor(F.col(id_col) / F.lit(STATE_BLOCK)).cast("bigint")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def laid_out(df: DataFrame, part_col: str, order_col: str) -> DataFrame:
    """Balanced write tasks per partition value, rows sorted by ``order_col`` in each file."""
    return df.hint("rebalance", part_col).sortWithinPartitions(part_col, order_col)


def month_slices(facts: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A way to bring rows together by month and, in large months, by slices of ids (``_slice``)."""
    large = facts.groupBy("acct_month").count().where(F.col("count") > SLICE_ROWS).collect()  # one row per month
    slices = F.lit(1)
    for row in large:
        slices = F.when(F.col("acct_month") == row["acct_month"], -(-row["count"] // SLICE_ROWS)).otherwise(slices)
    number = F.pmod(F.xxhash64("fact_acct_id"), slices)
    return lambda rows: rows.withColumn("_slice", number).repartition("acct_month", "_slice")


class FactStore:
    """Fact table, date dimension and load state under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.facts_path = f"{self.root}/facts"
        self.dates_path = f"{self.root}/dates"
        self.state_path = f"{self.root}/load_state"
        self.checksums_path = f"{self.root}/checksums"
        self.arriving_path = f"{self.root}/arriving"

    # -- reading -------------------------------------------------------------
    def has_facts(self) -> bool:
        return path_exists(self.spark, self.facts_path)

    def has_state(self) -> bool:
        return path_exists(self.spark, self.state_path)

    def facts(self) -> DataFrame:
        return self.spark.read.parquet(self.facts_path)

    def dates(self) -> DataFrame | None:
        return self.spark.read.parquet(self.dates_path) if path_exists(self.spark, self.dates_path) else None

    def state(self, with_block: bool = False) -> DataFrame:
        cols = ["fact_acct_id", "status"] + (["id_block"] if with_block else [])
        return self.spark.read.parquet(self.state_path).select(*cols)

    def checksums(self) -> DataFrame | None:
        """Checksums per block of postings from the last comparison with the ledger."""
        found = path_exists(self.spark, f"{self.checksums_path}/_SUCCESS")
        return self.spark.read.parquet(self.checksums_path) if found else None

    def arriving(self) -> DataFrame | None:
        """Ids that the last stream batch was about to load."""
        found = path_exists(self.spark, f"{self.arriving_path}/_SUCCESS")
        return self.spark.read.parquet(self.arriving_path) if found else None

    # -- whole writes --------------------------------------------------------
    def write_arriving(self, ids: DataFrame) -> None:
        ids.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.arriving_path)

    def write_checksums(self, sums: DataFrame) -> None:
        sums.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.checksums_path)

    def write_facts(self, facts: DataFrame, together: bool = False) -> None:
        """Write the fact table; with ``together`` its rows already lie as ``postings_by_month`` leaves them."""
        self._by_month(facts, together).write.mode("overwrite").partitionBy("acct_month").parquet(self.facts_path)

    def append_facts(self, facts: DataFrame, together: bool = False) -> None:
        """Add rows of postings that have no fact row yet (new files in their months)."""
        self._by_month(facts, together).write.mode("append").partitionBy("acct_month").parquet(self.facts_path)

    def _by_month(self, facts: DataFrame, together: bool) -> DataFrame:
        return facts if together else laid_out(facts, "acct_month", "account_id")

    def append_state(self, state: DataFrame) -> None:
        """Add load-state rows of postings that have none yet."""
        laid_out(state.select("fact_acct_id", "status", state_block().alias("id_block")), "id_block",
                 "fact_acct_id").write.mode("append").partitionBy("id_block").parquet(self.state_path)

    def compact_months(self, months: list | None = None) -> None:
        """Rewrite months (all when None) into balanced, account-sorted files.

        Appends leave a few small files per month and call; compacting merges
        them without changing any row.
        """
        facts = self.facts()
        if months is not None:
            facts = facts.where(F.col("acct_month").isin(months))
        self._replace(facts, self.facts_path, "acct_month", "account_id")

    def crowded_months(self, target_bytes: int = TARGET_FILE_BYTES, spare: int = 8) -> list:
        """Months held in over ``spare`` files more than their size asks for.

        Files and sizes come from the metadata that Spark adds to each row; no column is read.
        """
        files = self.facts().select("acct_month", "_metadata.file_path", "_metadata.file_size").distinct()
        months = files.groupBy("acct_month").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
        return [row[0] for row in months.where(
            F.col("files") > F.ceil(F.col("bytes") / target_bytes) + spare).select("acct_month").collect()]

    def merge_small_files(self, target_bytes: int = TARGET_FILE_BYTES, spare: int = 8) -> list:
        """Compact the crowded months, and only those; returns them."""
        months = self.crowded_months(target_bytes, spare) if self.has_facts() else []
        if months:
            self.compact_months(months)
        return months

    def write_dates(self, dates: DataFrame, append: bool = False) -> None:
        dates.write.mode("append" if append else "overwrite").parquet(self.dates_path)

    def write_state(self, state: DataFrame) -> None:
        laid_out(state.select("fact_acct_id", "status", state_block().alias("id_block")), "id_block",
                 "fact_acct_id").write.mode("overwrite").partitionBy("id_block").parquet(self.state_path)

    # -- partial rewrites ----------------------------------------------------
    def _replace(self, content: DataFrame, path: str, part_col: str, order_col: str) -> None:
        """Write ``content`` over the partitions it holds (others are left alone)."""
        self._overwrite(laid_out(content, part_col, order_col), path, part_col)

    def _overwrite(self, content: DataFrame, path: str, part_col: str) -> None:
        content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part_col).parquet(path)

    def _touched(self, frames: list[DataFrame | None], part_col: str) -> list:
        parts = [f.select(part_col) for f in frames if f is not None]
        if not parts:
            return []
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        # Partition values only: bounded by the number of months (or id blocks).
        return sorted(r[0] for r in u.distinct().collect())

    def apply_fact_changes(self, upserts: DataFrame | None = None, updates: DataFrame | None = None,
                           update_cols: list[str] | None = None, deletes: DataFrame | None = None) -> list:
        """Rewrite the months touched by new rows, column updates or deletions.

        ``upserts``: complete fact rows that replace any row with their id.
        ``updates``: ``fact_acct_id``, ``acct_month`` and new values of
        ``update_cols``.  ``deletes``: ``fact_acct_id`` and ``acct_month`` of
        rows to remove.  Returns the touched months.
        """
        months = self._touched([upserts, updates, deletes], "acct_month")
        if not months:
            return []
        if upserts is None:
            emptied = self._change_months(updates, update_cols, deletes)
        else:
            current = self.facts().where(F.col("acct_month").isin(months))
            columns = current.columns
            for r in [f.select("fact_acct_id") for f in (upserts, deletes) if f is not None]:
                current = current.join(r, "fact_acct_id", "left_anti")
            if updates is not None:
                current = update_from(current, updates.select("fact_acct_id", *update_cols), "fact_acct_id", update_cols)
            content = current.unionByName(upserts.select(*columns))
            emptied = self._without_rows(content, months) if deletes is not None else []
            self._replace(content, self.facts_path, "acct_month", "account_id")
        self._drop_partitions(self.facts_path, "acct_month", emptied)
        return months

    def _without_rows(self, content: DataFrame, months: list) -> list:
        kept = {r[0] for r in content.select("acct_month").distinct().collect()}
        return [m for m in months if m not in kept]

    def _change_months(self, updates: DataFrame | None, update_cols: list[str] | None, deletes: DataFrame | None) -> list:
        """Write the months of ``updates`` and ``deletes`` anew; returns those left without rows.

        Facts stay in the tasks that read them, and the changes of a few months at
        a time are sent there.  These months hold no more facts than all tasks
        together can sort in memory.  Only months with very many changes are shuffled,
        once, to where the joins need them and the files are written.
        """
        changes = [f.select("acct_month") for f in (deletes, updates) if f is not None]
        counts = functools.reduce(DataFrame.unionByName, changes).groupBy("acct_month").count().collect()  # one row per month
        many = [r["acct_month"] for r in counts if r["count"] > SLICE_ROWS]
        few = {r["acct_month"]: r["count"] for r in counts if r["count"] <= SLICE_ROWS}
        held = dict(self.facts().where(F.col("acct_month").isin(list(few))).groupBy("acct_month").count().collect())
        rounds, room, space = [], 0, 0
        for month, count in sorted(few.items()):
            if count > room or held.get(month, 0) > space:
                rounds.append([])
                room, space = 2 * SLICE_ROWS, self.spark.sparkContext.defaultParallelism * SLICE_ROWS
            rounds[-1].append(month)
            room, space = room - count, space - held.get(month, 0)
        emptied = []
        for months in ([many] if many else []) + rounds:
            here = F.col("acct_month").isin(months)
            current = self.facts().where(here)
            columns, keys, bring = current.columns, ["acct_month", "fact_acct_id"], F.broadcast
            if months is many:
                bring = month_slices(current)
                current, keys = bring(current), ["acct_month", "_slice", "fact_acct_id"]
            if deletes is not None:
                current = current.join(bring(deletes.select("fact_acct_id", "acct_month").where(here)), keys, "left_anti")
            if updates is not None:
                current = update_from(current, bring(updates.select("fact_acct_id", "acct_month", *update_cols).where(here)),
                                      keys, update_cols)
            content = current.select(*columns)
            if deletes is not None:
                emptied += self._without_rows(content, months)
            self._overwrite(content.sortWithinPartitions("acct_month", "account_id"), self.facts_path, "acct_month")
        return emptied

    def _drop_partitions(self, path: str, part_col: str, emptied: list) -> None:
        """Remove partitions with no rows left through a static partition overwrite of nothing.

        The overwrite goes through a temporary view over the folder, so no
        catalog (metastore) entry is created.
        """
        if not emptied:
            return
        view = f"store_{uuid.uuid4().hex[:8]}"
        schema = self.spark.read.parquet(path).schema
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} USING parquet OPTIONS (path '{path}')")
        try:
            nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                                for f in schema.fields if f.name != part_col)
            for m in emptied:
                self.spark.sql(f"INSERT OVERWRITE TABLE {view} PARTITION ({part_col}={int(m)}) "
                               f"SELECT {nothing} WHERE false")
        finally:
            self.spark.catalog.dropTempView(view)

    def apply_state_changes(self, changes: DataFrame) -> None:
        """Set ``status`` of the postings in ``changes`` (``fact_acct_id``, ``status``)."""
        ch = changes.select("fact_acct_id", "status", state_block().alias("id_block"))
        blocks = self._touched([ch], "id_block")
        if not blocks:
            return
        current = self.spark.read.parquet(self.state_path).where(F.col("id_block").isin(blocks))
        content = current.join(ch.select("fact_acct_id"), "fact_acct_id", "left_anti").unionByName(ch)
        self._replace(content, self.state_path, "id_block", "fact_acct_id")

    def move_state(self, first: int, last: int, old: list[str | None], new: str) -> None:
        """Set the status of postings with ids from ``first`` to ``last`` that is one of ``old`` to ``new``."""
        status = F.col("status")
        moves = status.isin([s for s in old if s is not None]) & status.isNotNull()
        if None in old:
            moves = moves | status.isNull()
        moves = moves & F.col("fact_acct_id").between(first, last)
        current = self.spark.read.parquet(self.state_path).where(
            F.col("id_block").between(first // STATE_BLOCK, last // STATE_BLOCK))
        # Every row stays in its block, so nothing needs a shuffle.
        moved = current.withColumn("status", F.when(moves, F.lit(new)).otherwise(status))
        self._overwrite(moved.sortWithinPartitions("id_block", "fact_acct_id"), self.state_path, "id_block")

    def drop_state(self, ids: DataFrame) -> None:
        """Remove the load state of the postings in ``ids`` (``fact_acct_id``)."""
        gone = ids.select("fact_acct_id", state_block().alias("id_block"))
        blocks = self._touched([gone], "id_block")
        if not blocks:
            return
        current = self.spark.read.parquet(self.state_path).where(F.col("id_block").isin(blocks))
        content = current.join(gone.select("fact_acct_id"), "fact_acct_id", "left_anti")
        kept = {r[0] for r in content.select("id_block").distinct().collect()}
        self._replace(content, self.state_path, "id_block", "fact_acct_id")
        self._drop_partitions(self.state_path, "id_block", [b for b in blocks if b not in kept])
