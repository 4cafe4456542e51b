"""Cube operators on ledger facts: cells, level subtotals, cross totals, pivots.

The only stored measures are sums, so every result is computed in two steps:
facts are first summed per fine-grained key (one shuffle, with a map-side
partial aggregate that absorbs hot keys), and only those cells - whose count is
bounded by the dimension sizes, not by the ledger - are joined to dimension
tables and re-aggregated into levels.  Dimension tables are never joined to
fact-sized data, so broadcast choices are left to Spark's size statistics and
adaptive execution.

Measures, with the accounting names: ``credit`` sums ``amtacctcr``, ``debit``
sums ``amtacctdr`` and ``balance`` is credit minus debit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM = "decimal(34,6)"
DIFF = "decimal(35,6)"
WIDE = "decimal(38,6)"


def cells(facts: DataFrame, keys: Sequence[str | Column], count: bool = True) -> DataFrame:
    """Sum credit and debit (and count postings) per key combination."""
    aggs = [F.sum("amtacctcr").alias("credit"), F.sum("amtacctdr").alias("debit")]
    if count:
        aggs.append(F.count(F.lit(1)).alias("postings"))
    return facts.groupBy(*keys).agg(*aggs)


def reaggregate(df: DataFrame, keys: Sequence[str | Column], count: bool = True, extra=()) -> DataFrame:
    """Sum pre-aggregated cells to coarser keys."""
    aggs = [F.sum("credit").alias("credit"), F.sum("debit").alias("debit")]
    if count:
        aggs.append(F.sum("postings").alias("postings"))
    return df.groupBy(*keys).agg(*aggs, *extra)


def balance(credit: Column | str = "credit", debit: Column | str = "debit") -> Column:
    c = F.col(credit) if isinstance(credit, str) else credit
    d = F.col(debit) if isinstance(debit, str) else debit
    return c - d


def blank_zero(c: Column) -> Column:
    """The value, or NULL when it is exactly zero (decimals compare numerically)."""
    return F.when(c != 0, c)


def with_measures(df: DataFrame, sum_type: str = SUM, diff_type: str = DIFF,
                  open_balance: bool = False) -> DataFrame:
    """Cast sums to their result types and add balance (and open balance)."""
    out = (df.withColumn("credit", F.col("credit").cast(sum_type))
           .withColumn("debit", F.col("debit").cast(sum_type))
           .withColumn("balance", balance().cast(diff_type)))
    if open_balance:
        out = out.withColumn("open_balance", blank_zero(F.col("balance")))
    return out


def level_subtotals(cells_df: DataFrame, levels: Sequence[tuple[str, str]], labels: dict[str, Column],
                    include_all: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Totals at each level of a level hierarchy, and for All.

    ``levels`` lists ``(level_name, key_column)`` from the top level down.
    Cells must be pre-aggregated and already joined to the dimension (with a
    left join, so members unknown to the dimension have NULL level keys).
    The roll-up keeps the whole key path; ``grouping_id`` tells a total from
    a NULL member.  Facts of unknown members count only in All: their rows
    are dropped at every level where the unknown key is grouped.

    ``labels`` maps a level name to its label expression, evaluated on the
    first row of the group (labels depend on the level's key only).
    ``carry`` names further functionally dependent columns to keep.
    """
    keys = [k for _, k in levels]
    label_cols = [F.max(expr).alias(f"_label_{name}") for name, expr in labels.items() if name != "all"]
    carried = [F.max(c).alias(c) for c in carry]
    if include_all:
        cells_df = with_empty_member(cells_df)
    rolled = cells_df.rollup(*keys).agg(
        F.sum("credit").alias("credit"), F.sum("debit").alias("debit"),
        F.sum("postings").alias("postings"), F.grouping_id(*keys).alias("_gid"),
        *label_cols, *carried)
    n = len(keys)
    level_col = F.lit(None).cast("string")
    label_col = F.lit(None).cast("string")
    keep = F.lit(False)
    for depth, (name, key) in enumerate(levels):
        gid = (1 << (n - depth - 1)) - 1
        is_level = F.col("_gid") == gid
        level_col = F.when(is_level, F.lit(name)).otherwise(level_col)
        if name in labels:
            label_col = F.when(is_level, F.col(f"_label_{name}")).otherwise(label_col)
        known = F.lit(True)
        for _, upper in levels[: depth + 1]:
            known = known & F.col(upper).isNotNull()
        keep = keep | (is_level & known)
    all_gid = (1 << n) - 1
    level_col = F.when(F.col("_gid") == all_gid, F.lit("all")).otherwise(level_col)
    if "all" in labels:
        label_col = F.when(F.col("_gid") == all_gid, labels["all"]).otherwise(label_col)
    if include_all:
        keep = keep | (F.col("_gid") == all_gid)
    return (rolled.where(keep)
            .withColumn("level", level_col)
            .withColumn("label", label_col)
            .drop("_gid", *[f"_label_{name}" for name in labels if name != "all"]))


def with_empty_member(cells_df: DataFrame) -> DataFrame:
    """Add one row whose keys and measures are all NULL.

    A roll-up of no rows has no total row; with this row the All total always
    exists (its sums stay NULL without facts), while at every grouped level
    the row has NULL keys and is dropped as an unknown member.  It keeps the
    total in the same single aggregation pass as the levels.
    """
    empty = cells_df.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in cells_df.schema.fields])
    return cells_df.unionByName(empty)


def grand_total(cells_df: DataFrame) -> DataFrame:
    """One row with the sums over all cells; present even when there are none."""
    return cells_df.agg(F.sum("credit").alias("credit"), F.sum("debit").alias("debit"),
                        F.sum("postings").alias("postings"))


def cross_totals(cells_df: DataFrame, sets: Sequence[Sequence[str]], all_keys: Sequence[str]) -> DataFrame:
    """Totals for several grouping sets in one aggregation.

    Returns the keys (NULL where not grouped), the sums and ``_gid`` (the
    grouping id over ``all_keys``) so callers can name each set.
    """
    return cells_df.groupingSets([list(s) for s in sets], *all_keys).agg(
        F.sum("credit").alias("credit"), F.sum("debit").alias("debit"),
        F.sum("postings").alias("postings"), F.grouping_id(*all_keys).alias("_gid"))


def grouping_id_of(grouped: Sequence[str], all_keys: Sequence[str]) -> int:
    """The ``grouping_id`` value of a grouping set: a 1 bit for every key not grouped."""
    n = len(all_keys)
    return sum(1 << (n - i - 1) for i, k in enumerate(all_keys) if k not in grouped)


def pivot_table(cells_df: DataFrame, rows: Sequence[str], column: str, members: Sequence,
                value: Column, names: Sequence[str], total: str | None = None) -> DataFrame:
    """Lay members of one key out as columns.

    ``members`` is the fixed, bounded list of column members; a member
    without cells gives NULL.  Implemented as one conditional aggregation
    (the same plan Spark's ``pivot`` builds for explicit values), with an
    optional ``total`` over all members.
    """
    aggs = [F.sum(F.when(F.col(column) == F.lit(m), value)).alias(n) for m, n in zip(members, names)]
    if total:
        aggs.append(F.sum(value).alias(total))
    return cells_df.groupBy(*rows).agg(*aggs)


def dense_grid(members_a: DataFrame, members_b: DataFrame, key_b: str) -> DataFrame:
    """Every member of ``a`` paired with every member of ``b``.

    Both sides are bounded member lists of dimensions.  The second list is
    turned into one array by a scalar subquery and exploded next to each
    member of the first, so no join is planned.
    """
    values = members_b.agg(F.sort_array(F.collect_set(key_b))).scalar()
    return members_a.withColumn(key_b, F.explode(values))


def drop_empty(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop cells whose measures are all NULL (the pivot "non empty" option)."""
    return df.dropna(how="all", subset=list(measures))
