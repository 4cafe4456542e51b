"""Numbering and summing rows in order when one group may hold most of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import new_work_dir

# ``monotonically_increasing_id`` counts a task's rows in the lower 33 bits, below the task's number.
TASK_BITS = 33


def staged_in_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Write ``df`` cut into ranges of ``columns`` (nulls first) and read it back with ``_at``, which rises in that order."""
    keys = [F.asc_nulls_first(c) for c in columns]
    path = new_work_dir(df.sparkSession, "ordered")
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``position`` (from 0, in ``order`` within ``group``) and ``group_rows`` (rows of the group).

    Nulls sort first and form a group of their own.  Rows equal in all of
    ``group`` and ``order`` are numbered in no fixed order.  The rows are cut
    into ranges, so a group of any size spreads over many tasks; only one
    summary row per group and range is put in sequence.
    """
    rows = staged_in_order(df, [*group, *order]).withColumn("_range", F.shiftright("_at", TASK_BITS))
    ranges = rows.groupBy(*group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(*[F.col(c) for c in group] or [F.lit(0)])
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        *[F.col(c).alias(f"_group_{c}") for c in group], F.col("_range").alias("_group_range"),
        (F.col("_first") - F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_shift"),
        F.sum("_n").over(whole).alias("group_rows"))
    same = F.col("_range") == F.col("_group_range")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_group_{c}"))
    return rows.join(starts, same).select(
        *df.columns, (F.col("_at") - F.col("_shift")).alias("position"), "group_rows")


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[str], amount: str) -> DataFrame:
    """Add ``position`` (from 1, in ``order`` within ``group``) and ``total``, the sum of ``amount`` up to and including the row.

    Nulls sort first and form a group of their own; a null amount adds nothing.
    Each range of a group is summed on its own, and one summary row per group
    and range carries count and sum over to the next.
    """
    rows = staged_in_order(df, [*group, *order]).withColumn("_range", F.shiftright("_at", TASK_BITS))
    within = Window.partitionBy(*group, "_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*[F.col(c) for c in group] or [F.lit(0)]).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    opening = rows.groupBy(*group, "_range").agg(F.count("*").alias("_n"), F.sum(amount).alias("_sum")).select(
        *[F.col(c).alias(f"_group_{c}") for c in group], F.col("_range").alias("_group_range"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_opening"))
    same = F.col("_range") == F.col("_group_range")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_group_{c}"))
    summed = rows.withColumn("_nth", F.count("*").over(within)).withColumn(
        "_moved", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return summed.join(opening, same).select(
        *df.columns, (F.col("_before") + F.col("_nth")).alias("position"), (F.col("_opening") + F.col("_moved")).alias("total"))
