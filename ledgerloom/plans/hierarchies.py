"""Dimension trees of the cube: accounts (chart trees) and cost centres (dotted codes)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.labels import member_label
from ledgerloom.operators.trees import closure, dotted_code_parents, parent_edges
from ledgerloom.sources.tables import ErpTables


@dataclass
class Tree:
    """Nodes with labels, their parent edges and the ancestor closure."""
    nodes: DataFrame      # node_id, label (and source columns)
    edges: DataFrame      # node_id, parent_id
    closure: DataFrame    # ancestor_id, node_id, distance


def account_tree(tables: ErpTables) -> Tree:
    """Accounts: the parent is the account named by ``parent_id``; others are roots."""
    accounts = tables.c_elementvalue
    edges = parent_edges(accounts, "c_elementvalue_id", "parent_id")
    nodes = accounts.select(F.col("c_elementvalue_id").alias("node_id"), "c_element_id", "value", "name",
                            member_label(F.col("value"), " ", F.col("name")).alias("label"))
    return Tree(nodes, edges, closure(edges))


def cost_centre_tree(tables: ErpTables) -> Tree:
    """Cost centres: the parent is implied by the longest dotted prefix of the code."""
    centres = tables.c_activity
    edges = dotted_code_parents(centres, "c_activity_id", "value")
    nodes = centres.select(F.col("c_activity_id").alias("node_id"), "value", "name",
                           member_label(F.col("value"), " ", F.col("name")).alias("label"))
    return Tree(nodes, edges, closure(edges))
