"""Connected components of a link table by alternating star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import staged


def connected(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (``a``, ``b``): ``node``, ``component``.

    Each round hangs larger neighbours, then smaller ones, onto a node's
    smallest neighbour, until only stars remain.  Rounds grow with the
    logarithm of the longest chain.  Only sums per node and joins on it are
    needed, so a node with very many links is no single task's work.
    """
    links = staged(links.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 1))")).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(smallest, "a").selectExpr("b AS a", "low AS b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").selectExpr("b AS a", "low AS b")
        links = staged(small.unionByName(lowest.selectExpr("a", "low AS b")).distinct(), "links")
    return links.selectExpr("a AS node", "b AS component").unionByName(
        links.selectExpr("b AS node", "b AS component").distinct())
