"""The prefix trie against a version that lists every beginning of every conversation."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from ledgerloom.llm import conversation_trie
from ledgerloom.llm.radix_tree import RadixTree

TURNS = "conv_id long, turn long, role string, text string, block int, node string"


def plain_trie(turns: list[tuple], conversations: list[int]) -> list[tuple]:
    talks = {c: [] for c in conversations}
    for conv_id, turn, role, text, *_ in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(conv_id)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaves = sum(not any(len(other) == len(m) + 1 and other[:len(m)] == m for other in below) for m in below)
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(m) == len(node) + 1 for m in below), leaves, saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns() -> list[tuple]:
    """Made-up chats: shared beginnings, copies, nulls, one very long chat and one logged very often."""
    luck = random.Random(5)
    turns = []
    for conv_id in range(60):
        for turn in range(luck.randint(1, 6)):
            turns.append((conv_id, None if turn == 0 else turn, luck.choice(["user", None]), luck.choice(["a", "é", None]), 1, "x"))
    turns += [(100 + i, turn, "user", f"turn {turn}", 1, "x") for i in range(40) for turn in range(3)]
    turns += [(200, turn, "user", f"turn {turn}", 1, "x") for turn in range(300)]
    return [*turns, (None, 1, "user", "nobody", 1, "x")]


@pytest.mark.parametrize("block", [1, 7, 2048])
def test_trie_equals_the_plain_one(spark, block):
    turns, silent = made_up_turns(), [3, 500, 501]
    named = spark.createDataFrame([(c,) for c in [*silent, None]], "conv_id long")
    out = conversation_trie.prefix_trie(spark.createDataFrame(turns, TURNS).repartition(3), named, block)
    assert out.columns == ["conv_id", "depth", "parent_conv_id", *conversation_trie.FIGURES, "ends_sha256"]
    assert sorted((tuple(r) for r in out.collect()), key=str) == plain_trie(turns, silent)


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_radix_tree_keeps_keys_in_every_layout():
    tree, luck = RadixTree(), random.Random(2)
    keys = [bytes([i, 0]) for i in range(256)] + [bytes(luck.choices(range(3), k=luck.randint(0, 9))) for _ in range(300)]
    luck.shuffle(keys)
    for key in keys:
        tree.insert(key, key)
    found, stack = [], [tree.root]
    while stack:
        node = stack.pop()
        assert all(value == node.key[:node.end] for value in node.values)
        found += node.values
        stack += node.children
    assert sorted(found) == sorted(keys)
