"""Trees: closure, cycles, dotted-code parents and depth-first order on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.trees import CycleError, closure, dotted_code_parents, parent_edges, sibling_order_paths


def test_closure_pairs_each_node_with_all_ancestors(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 1), (5, 99), (6, 0)], "id long, parent long")
    edges = parent_edges(nodes, "id", "parent")
    pairs = {(r.ancestor_id, r.node_id, r.distance) for r in closure(edges).collect()}
    assert pairs == {(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 6, 0),
                     (1, 2, 1), (2, 3, 1), (1, 3, 2), (1, 4, 1)}


def test_cycle_is_reported_with_a_node_on_it(spark):
    nodes = spark.createDataFrame([(1, 3), (2, 1), (3, 2), (4, None), (5, 4)], "id long, parent long")
    with pytest.raises(CycleError, match=r"node [123]\b"):
        closure(parent_edges(nodes, "id", "parent"))


def test_dotted_code_parents(spark):
    rows = [(1, "1"), (2, "1.2 "), (3, "3"), (4, "3.9.1"), (5, "10"), (6, "10.11"), (7, "100"),
            (8, "2_x"), (9, "2_x.1"), (10, "2%x.1"), (11, "10"), (12, "1.2"), (13, "1.2.5")]
    centres = spark.createDataFrame(rows, "id long, value string")
    parents = {r.node_id: r.parent_id for r in dotted_code_parents(centres, "id", "value").collect()}
    assert parents[2] == 1           # '1.2 ' under '1'
    assert parents[4] == 3           # '3.9' missing, so '3'
    assert parents[6] == 5           # '10' (lowest id of two), never '1'
    assert parents[7] is None        # '100' is a root
    assert parents[9] == 8           # '_' is a plain character
    assert parents[10] is None       # '%' is not a wildcard
    assert parents[13] == 12         # longest existing prefix wins
    assert parents[1] is None and parents[3] is None


def test_depth_first_order_matches_a_recursive_walk(spark):
    rows = [(1, None, "b"), (2, None, "a"), (3, 1, "z"), (4, 1, "y"), (5, 4, "c"), (6, 2, "Ä"), (7, 2, "B"),
            (8, 2, "B")]
    nodes = spark.createDataFrame(rows, "node_id long, parent_id long, value string").withColumn("g", F.lit(1))
    pairs = closure(nodes.select("node_id", "parent_id"))
    paths = sibling_order_paths(nodes.withColumn("_id", F.col("node_id")), pairs, "g", ["value", "_id"])
    got = [r.node_id for r in paths.orderBy("path").collect()]

    children = {}
    for nid, parent, value in rows:
        children.setdefault(parent, []).append((value.encode("utf-8"), nid))

    def walk(parent):
        out = []
        for _, nid in sorted(children.get(parent, [])):
            out.append(nid)
            out.extend(walk(nid))
        return out

    assert got == walk(None)
