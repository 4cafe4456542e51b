"""Ragged trees: parent edges, transitive closure, subtree roll-up, display order.

Trees here are dimension tables (accounts, cost centres): their size is bounded
by the chart, not by the ledger.  Fact data only meets a tree after it has been
aggregated per node, so a root never becomes a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import ensure_context_checkpoint


class CycleError(ValueError):
    """The parent edges of a tree contain a cycle."""


def parent_edges(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """``(node_id, parent_id)`` per node; a NULL parent or one naming no node makes a root."""
    ids = nodes.select(F.col(id_col).alias("_pid")).distinct()
    edges = nodes.select(F.col(id_col).alias("node_id"), F.col(parent_col).alias("_parent"))
    return (edges.join(ids, edges["_parent"] == ids["_pid"], "left")
            .select("node_id", F.when(F.col("_pid").isNotNull(), F.col("_parent")).alias("parent_id")))


def closure(edges: DataFrame, checkpoint: bool = True, checkpoint_every: int = 4) -> DataFrame:
    """All ``(ancestor_id, node_id, distance)`` pairs, each node paired with itself at 0.

    Climbs one parent step per round with an equi-join of the current
    frontier against the edges; the loop runs once per tree level.  Each
    round's frontier is cached and checked with a single aggregate (is it
    empty, does a node reach itself); every ``checkpoint_every`` rounds and
    at the end the data is checkpointed to the shared checkpoint folder, so
    lineage stays a few rounds long and a lost executor recomputes little.
    A node that reaches itself lies on a cycle, which raises
    :class:`CycleError` naming it.
    """
    if checkpoint:
        ensure_context_checkpoint(edges.sparkSession)
    up = edges.where(F.col("parent_id").isNotNull()).select(
        F.col("node_id").alias("_child"), F.col("parent_id").alias("_parent"))
    parts = [edges.select(F.col("node_id").alias("ancestor_id"), "node_id", F.lit(0).alias("distance"))]
    frontier = up.select(F.col("_parent").alias("ancestor_id"), F.col("_child").alias("node_id"),
                         F.lit(1).alias("distance"))
    cached = []
    rounds = 0
    while True:
        rounds += 1
        if checkpoint and rounds % checkpoint_every == 0:
            frontier = frontier.checkpoint(eager=True)
        else:
            frontier = frontier.persist()
            cached.append(frontier)
        state = frontier.agg(F.count(F.lit(1)).alias("n"),
                             F.min(F.when(F.col("ancestor_id") == F.col("node_id"), F.col("node_id"))).alias("loop")
                             ).first()
        if state["loop"] is not None:
            for c in cached:
                c.unpersist()
            raise CycleError(f"tree has a cycle through node {state['loop']}")
        if not state["n"]:
            break
        parts.append(frontier)
        frontier = (frontier.join(up, frontier["ancestor_id"] == up["_child"])
                    .select(F.col("_parent").alias("ancestor_id"), "node_id",
                            (F.col("distance") + 1).alias("distance")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if checkpoint:
        out = out.checkpoint(eager=True)
        for c in cached:
            c.unpersist()
    return out


def subtree_totals(node_cells: DataFrame, closure_pairs: DataFrame, node_col: str,
                   by: list[str], measures: list[str]) -> DataFrame:
    """Sum measures of every node's subtree: its own cells plus all descendants'.

    ``node_cells`` must already be aggregated per node (and ``by``), so the
    join to the closure multiplies at most nodes x depth rows.  Cells on a
    node absent from the tree drop out.
    """
    joined = node_cells.join(closure_pairs, node_cells[node_col] == closure_pairs["node_id"])
    return joined.groupBy(F.col("ancestor_id"), *by).agg(*[F.sum(m).alias(m) for m in measures])


def sibling_order_paths(nodes: DataFrame, closure_pairs: DataFrame, group_col: str,
                        sort_cols: list[str]) -> DataFrame:
    """Depth-first display order of a forest.

    ``nodes`` holds ``node_id``, ``parent_id``, ``group_col`` and the sort
    columns.  Siblings (same parent within ``group_col``) are ranked by
    ``sort_cols``; a node's path is the array of ranks from its root down to
    itself, and sorting by that array puts every parent directly before its
    subtree.  Returns ``node_id, depth, path``.
    """
    ranks = nodes.select("node_id", F.row_number().over(
        Window.partitionBy(group_col, "parent_id").orderBy(*[F.col(c).asc_nulls_last() for c in sort_cols])
    ).alias("_rank"))
    steps = closure_pairs.join(ranks.withColumnRenamed("node_id", "ancestor_id"), "ancestor_id")
    return steps.groupBy("node_id").agg(
        F.max("distance").alias("depth"),
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("distance"), F.col("_rank"))), asc=False),
                    lambda s: s["_rank"]).alias("path"))


def dotted_code_parents(centres: DataFrame, id_col: str, code_col: str) -> DataFrame:
    """Parent of each node whose code is a dotted path such as ``2.3.1``.

    The parent is the node whose code is the longest ``p`` such that the code
    begins with ``p`` followed by a dot; codes compare as plain text (case,
    blanks, ``_`` and ``%`` included).  Among several nodes with that code the
    lowest id wins.  Candidate prefixes are generated per node and matched
    with an equi-join on the code, so no prefix (LIKE) theta join is needed.
    """
    parts = F.split(F.col(code_col), "[.]", -1)
    prefixes = centres.select(
        F.col(id_col).alias("node_id"),
        F.posexplode(F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                                 lambda i: F.when(F.size(parts) > 1,
                                                  F.array_join(F.slice(parts, 1, i), ".")))).alias("_i", "_prefix"),
    ).where(F.col("_prefix").isNotNull())
    owners = centres.groupBy(F.col(code_col).alias("_prefix")).agg(F.min(id_col).alias("_owner"))
    matched = prefixes.join(owners, "_prefix")
    best = matched.groupBy("node_id").agg(F.max_by("_owner", "_i").alias("parent_id"))
    return (centres.select(F.col(id_col).alias("node_id"))
            .join(best, "node_id", "left"))
