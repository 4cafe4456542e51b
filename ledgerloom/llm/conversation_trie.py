"""The prefix trie of logged conversations: which beginnings they share, and what sharing saves.

Each distinct turn gets an id of 16 bytes, so a conversation becomes a byte key.
Keys are sorted and cut into blocks of neighbours; an adaptive radix tree
holds the keys of one block, and only byte depths at which a turn ends count as
nodes of the trie.

A beginning that also occurs in a neighbouring block is reported by each block
with its share of the figures.  All figures are sums (or the least id), so
shares are added up afterwards.  A common first turn or a conversation logged a million times
hence spreads over as many blocks as it fills.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import read_table, staged
from ledgerloom.llm.radix_tree import RadixTree
from ledgerloom.operators.ordering import number_rows

TURN_BYTES = 16
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
SHARES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends string, node binary, parent binary, block long")


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``key`` (the ids of its turns) and ``sizes`` (bytes of each text) of every conversation.

    A null role or text counts as empty.  Turns are ordered by ``turn``, nulls
    first, and equal turn numbers by id.  ``conversations`` (``conv_id``) may name some without
    turns.  Rows without conv_id are dropped.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    marked = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct(
        "turn", turn_id.alias("id"), F.octet_length(text).alias("size")).alias("mark"))
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        marked = marked.unionByName(named.withColumn("mark", F.lit(None)))
    marks = F.sort_array(F.collect_list("mark"))  # which leaves out the null marks
    return marked.groupBy("conv_id").agg(marks.alias("marks")).select(
        "conv_id", F.unhex(F.array_join("marks.id", "")).alias("key"), F.col("marks.size").alias("sizes"))


def _shares_of_block(rows: pd.DataFrame) -> pd.DataFrame:
    """What one block knows of each beginning in it; the last key before and the first after are neighbours."""
    rows = rows.sort_values("position")
    block = int(rows.block.iloc[0])
    keys = [bytes(key) for key in rows.key]
    own = rows.own.to_numpy()
    first, last = int(own.argmax()), len(own) - int(own[::-1].argmax())
    before = keys[0] if first else None
    after = keys[-1] if last < len(keys) else None
    tree, sizes = RadixTree(), {}
    for key, conv_id, lengths in zip(keys[first:last], rows.conv_id.to_numpy()[first:last], rows.sizes.to_numpy()[first:last]):
        tree.insert(key, int(conv_id))
        sizes.update(zip((key[i:i + TURN_BYTES] for i in range(0, len(key), TURN_BYTES)), lengths))

    nodes: list[dict] = []

    def add(key: bytes, depth: int, parent: int, ends: list[int]) -> int:
        end = depth * TURN_BYTES
        above = nodes[parent] if depth else {"seen": before is not None, "goes_on": after is not None, "node": b""}
        turn = key[end - TURN_BYTES:end]
        place = slice(end - TURN_BYTES, end)
        seen = above["seen"] and (not depth or before[place] == turn)
        goes_on = above["goes_on"] and (not depth or after[place] == turn)
        shared = not depth or seen or goes_on
        nodes.append({
            "depth": depth, "parent": parent, "seen": seen, "goes_on": goes_on, "ends": sorted(ends),
            "node": hashlib.blake2b(above["node"] + turn, digest_size=16).digest() if shared else None,
            "conv_id": min(ends, default=None), "n_convs": len(ends), "n_children": 0, "n_leaves": 0, "saved_tokens": 0,
            "size": int(sizes[turn]) if depth else 0, "continued": goes_on})
        return len(nodes) - 1

    stack = [(tree.root, add(b"", 0, -1, tree.root.values))]
    while stack:
        branch, parent = stack.pop()
        for child in branch.children:
            above = parent
            for depth in range(child.start // TURN_BYTES + 1, child.end // TURN_BYTES + 1):
                at_end = depth * TURN_BYTES == child.end
                above = add(child.key, depth, above, child.values if at_end else [])
            stack.append((child, above))

    for node in reversed(nodes):  # children come after their parents
        once = not node["seen"]  # a node counts where it occurs first, a leaf where it occurs last
        node["n_leaves"] += not node["continued"]
        node["saved_tokens"] += (node["n_convs"] - once) * node["size"]
        if node["depth"]:
            above = nodes[node["parent"]]
            above["continued"] = True
            above["conv_id"] = node["conv_id"] if above["conv_id"] is None else min(above["conv_id"], node["conv_id"])
            above["n_children"] += once
            for figure in ("n_convs", "n_leaves", "saved_tokens"):
                above[figure] += node[figure]

    out = []
    for node in nodes:
        ids, above = ",".join(map(str, node["ends"])), nodes[node["parent"]] if node["depth"] else None
        out.append((node["conv_id"], node["depth"], above["conv_id"] if above and above["node"] is None else None,
                    *[node[f] for f in FIGURES], ids if node["node"] else hashlib.sha256(ids.encode()).hexdigest(),
                    node["node"], above["node"] if above else None, block))
    frame = pd.DataFrame(out, columns=["conv_id", "depth", "parent_conv_id", *FIGURES, "ends", "node", "parent", "block"])
    return frame.astype({"parent_conv_id": "Int64"})


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the lists of each node, read in order of node and block."""
    node, state = None, None
    for frame in frames:
        done = []
        for key, ids in zip(frame.node, frame.ends):
            key = bytes(key)
            if key != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            else:
                state.update(f",{ids}".encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_size: int = 2048) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one (depth 0) included.

    ``conv_id`` and ``depth`` name a node by its smallest member and its
    turns; ``parent_conv_id`` names its parent (null at depth 0).  ``n_convs``
    counts the conversations that begin with it, ``n_children`` the next
    longer beginnings, ``n_leaves`` those of its subtree that nothing
    continues.  ``saved_tokens`` is what storing each shared turn once saves in
    its subtree, in bytes of text.  ``ends_sha256`` is the SHA-256 of the ids, ascending and
    joined by commas, of the conversations that end there.

    ``block_size`` is the number of conversations in one radix tree; the result doesn't depend on it.
    No conversations give no rows.  One conversation's ids must fit into a task;
    one that occurs very often need not.
    """
    keys = staged(conversation_keys(turns, conversations), "keys")
    placed = number_rows(keys, [], ["key", "conv_id"])
    block = F.expr(f"position div {block_size}")
    to_next = F.when(F.expr(f"position % {block_size} = {block_size - 1} AND position + 1 < group_rows"), block + 1)
    to_last = F.when(F.expr(f"position % {block_size} = 0 AND position > 0"), block - 1)
    blocks = placed.withColumn("block", F.explode(F.array_compact(F.array(block, to_next, to_last))))
    shares = staged(blocks.select("conv_id", "key", "sizes", "position", "block", (F.col("block") == block).alias("own"))
                    .groupBy("block").applyInPandas(_shares_of_block, SHARES), "shares")

    parts = shares.where("node IS NOT NULL")
    lists = parts.where("ends != ''").select("node", "block", "ends").repartition("node").sortWithinPartitions("node", "block")
    digests = lists.select("node", "ends").mapInPandas(_digests, "node binary, ends_sha256 string")
    shared = staged(parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        *[F.sum(f).alias(f) for f in FIGURES]).join(digests, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "shared")
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    inner = shares.where("node IS NULL").withColumnRenamed("ends", "ends_sha256")
    under_shared = inner.where("parent IS NOT NULL").drop("parent_conv_id", "node", "block").unionByName(shared.drop("node"))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (inner.where("parent IS NULL").select(*columns)
            .unionByName(under_shared.join(parents, "parent", "left").select(*columns)))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of the conversations of a corpus folder."""
    return prefix_trie(read_table(spark, folder, "conversations"))
