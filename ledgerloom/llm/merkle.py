"""Merkle manifest of a dataset: a digest per record, a root per source and for everything, and a proof per record.

The trees are built by time-forward processing.  Nodes are labelled in the
order in which they can be computed.  A priority queue, ordered by label, holds
the digests sent to nodes that come later; each node takes its messages from the
front of the queue and sends its own digest to its parent.  A sweep back over
the labels sends every node the part of the proof above it, down to the leaves.

A task's queue holds one block of at most 4,096 neighbouring nodes.  Between
blocks, Spark's sorted shuffle is the queue: what a block computes goes to
the next round, which has 4,096 times fewer nodes.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import read_table, staged
from ledgerloom.operators.ordering import number_rows

FANOUT = 16
ROUND_LEVELS = 3
BLOCK = FANOUT ** ROUND_LEVELS
PROOF = "array<struct<before: string, after: string>>"
RECORD = ["doc_id", "source", "lang", "n_chars", "text"]


def record_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 (lowercase hex) of the columns, each written with its length in bytes; null is ``-``.

    With the lengths in it, values can't move from one column to the next unnoticed.
    """
    written = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        written.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*written), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to when joined with the siblings of ``proof``, level by level."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def levels_in_block(nodes: int) -> int:
    """How many levels a block of a tree climbs in one round: all of them in a tree of one block."""
    if nodes > BLOCK:
        return ROUND_LEVELS
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def sweep_up(digests: Sequence[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest at the top of a block, and the children of every node by label (level, place)."""
    queue = [((1, place // FANOUT), place, digest) for place, digest in enumerate(digests)] if levels else []
    children: dict[tuple[int, int], list[str]] = {}
    top = digests[0]
    while queue:  # sorted, hence a heap from the start
        label = queue[0][0]
        taken = []
        while queue and queue[0][0] == label:
            taken.append(heapq.heappop(queue)[2])
        children[label] = taken
        level, place = label
        top = hashlib.sha256("".join(taken).encode()).hexdigest()
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // FANOUT), place, top))
    return top, children


def sweep_down(children: dict[tuple[int, int], list[str]], levels: int, above: list[dict]) -> list[list[dict]]:
    """The proof of every leaf of a block; ``above`` is the proof of its top."""
    if not levels:
        return [above]
    queue = [(-levels, 0, above)]
    proofs = []
    while queue:
        level, place, proof = heapq.heappop(queue)
        digests = children[-level, place]
        for i in range(len(digests)):
            step = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1:])}
            if level == -1:
                proofs.append([step, *proof])
            else:
                heapq.heappush(queue, (level + 1, place * FANOUT + i, [step, *proof]))
    return proofs


def _top_of_block(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    size = int(nodes.group_rows.iloc[0])
    top, _ = sweep_up(nodes.digest.tolist(), levels_in_block(size))
    return pd.DataFrame({"tree": nodes.tree.iloc[:1], "position": nodes.position.iloc[:1] // BLOCK, "digest": top,
                         "group_rows": -(-size // BLOCK)})


def _proofs_of_block(nodes: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    levels = levels_in_block(int(nodes.group_rows.iloc[0]))
    _, children = sweep_up(nodes.digest.tolist(), levels)
    above = [{"before": step["before"], "after": step["after"]} for step in tops.proof.iloc[0]]
    return nodes.drop(columns=["group_rows"]).assign(proof=sweep_down(children, levels, above),
                                                     subroot=tops.subroot.iloc[0])


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees: the nodes that each round started from, and the root of each tree.

    ``nodes`` has ``tree``, ``position``, ``digest`` and ``group_rows`` (nodes of the tree).
    """
    largest = nodes.agg(F.max("group_rows")).first()[0] or 0
    rounds = []
    while largest > 1:
        rounds.append(nodes)
        nodes = staged(nodes.select("tree", "position", "digest", "group_rows")
                       .groupBy("tree", F.expr(f"position div {BLOCK}")).applyInPandas(
            _top_of_block, "tree string, position long, digest string, group_rows long"), "digests")
        largest = -(-largest // BLOCK)
    return rounds, nodes


def descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Send proofs from the roots (``tree``, ``position``, ``subroot``, ``proof``) back to the nodes of the first round."""
    for nodes in reversed(rounds):
        kept = [f for f in nodes.schema if f.name != "group_rows"]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
        tops = (nodes.groupBy("tree", F.expr(f"position div {BLOCK}"))
                .cogroup(tops.select("tree", "position", "subroot", "proof").groupBy("tree", "position"))
                .applyInPandas(_proofs_of_block, f"{schema}, proof {PROOF}, subroot string"))
    return tops


def prove_records(records: DataFrame) -> DataFrame:
    """The manifest of ``records`` (``source``, ``doc_id``, ``leaf`` and any other columns).

    Adds ``subroot`` (the root of the record's source), ``root`` (of all
    sources) and ``proof``: per level, from the leaf up, the digests before and
    after the node on its way to ``root``.  Up to 16 neighbouring nodes have one parent; a lone
    leaf is its own root.  Leaves are in order of ``doc_id``, then ``leaf``;
    sources in the order of their UTF-8 bytes; nulls come first, and records
    without a source form one of their own.  Repeated rows are leaves of their own.
    Names that begin with an underscore, ``tree``, ``position``,
    ``group_rows`` and ``digest`` are taken.
    """
    leaves = staged(number_rows(staged(records, "records"), ["source"], ["doc_id", "leaf"])
                    .withColumnsRenamed({"source": "tree", "leaf": "digest"}), "leaves")
    rounds, sources = climb(leaves)
    sources = sources.select(F.col("tree").alias("source"), "digest")
    source_nodes = staged(number_rows(sources, [], ["source"]).withColumn("tree", F.lit(None).cast("string")), "sources")
    source_rounds, roots = climb(source_nodes)
    root = roots.select("digest").first()
    none_above = F.array().cast(PROOF).alias("proof")
    above_sources = source_nodes if not source_rounds else descend(
        source_rounds, roots.select("tree", "position", F.lit(None).cast("string").alias("subroot"), none_above))
    if not source_rounds:
        above_sources = above_sources.withColumn("proof", none_above)
    tops = above_sources.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"),
                                F.col("digest").alias("subroot"), "proof")
    if rounds:
        proven = descend(rounds, tops)
    else:  # no source has more than one record
        above = tops.select(F.col("tree").alias("_tree"), "subroot", "proof")
        proven = leaves.join(above, leaves["tree"].eqNullSafe(above["_tree"]))
    return proven.withColumn("root", F.lit(root[0] if root else None).cast("string")).select(
        *[F.col({"source": "tree", "leaf": "digest"}.get(c, c)).alias(c) for c in records.columns],
        "subroot", "root", "proof")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every document of a corpus folder."""
    docs = read_table(spark, folder, "documents")
    return prove_records(docs.select("doc_id", "source", record_digest(RECORD).alias("leaf")))
