"""An adaptive radix tree over byte keys."""

from __future__ import annotations

from collections.abc import Iterator


class Children:
    """The children of a node by their first byte, in a layout that grows with their number.

    Up to 16 bytes are searched in a row; up to 48 children are found through an index of
    256 one-byte slots; more have a slot of their own each.
    """

    __slots__ = ("row", "index", "nodes")

    def __init__(self):
        self.row: bytearray | None = bytearray()
        self.index: bytearray | None = None
        self.nodes: list = []

    def get(self, byte: int):
        if self.row is not None:
            at = self.row.find(byte)
            return self.nodes[at] if at >= 0 else None
        if self.index is not None:
            at = self.index[byte]
            return self.nodes[at - 1] if at else None
        return self.nodes[byte]

    def put(self, byte: int, node) -> None:
        """Add a child, or replace the one under ``byte``."""
        if self.row is not None:
            at = self.row.find(byte)
            if at >= 0:
                self.nodes[at] = node
                return
            if len(self.row) < 16:
                self.row.append(byte)
                self.nodes.append(node)
                return
            self.index = bytearray(256)
            for at, known in enumerate(self.row):
                self.index[known] = at + 1
            self.row = None
        if self.index is not None:
            if self.index[byte]:
                self.nodes[self.index[byte] - 1] = node
                return
            if len(self.nodes) < 48:
                self.nodes.append(node)
                self.index[byte] = len(self.nodes)
                return
            slots = [None] * 256
            for known, at in enumerate(self.index):
                if at:
                    slots[known] = self.nodes[at - 1]
            self.nodes, self.index = slots, None
        self.nodes[byte] = node

    def __iter__(self) -> Iterator:
        return (node for node in self.nodes if node is not None)


class Node:
    """A stretch of bytes without a fork: ``key[start:end]`` of any key that passes through it."""

    __slots__ = ("key", "start", "end", "children", "values")

    def __init__(self, key: bytes, start: int, end: int):
        self.key, self.start, self.end = key, start, end
        self.children = Children()
        self.values: list = []


def _agreement(a: bytes, b: bytes, start: int, end: int) -> int:
    """Up to where ``a`` and ``b``, equal before ``start``, agree within ``a[start:end]``."""
    if b.startswith(a[start:end], start):
        return end
    while a[start:start + 1] == b[start:start + 1]:
        start += 1
    return start


class RadixTree:
    """Byte keys with the values stored under each; a shared beginning is kept once."""

    def __init__(self):
        self.root = Node(b"", 0, 0)

    def insert(self, key: bytes, value) -> None:
        node = self.root
        while node.end < len(key):
            child = node.children.get(key[node.end])
            if child is None:
                leaf = Node(key, node.end, len(key))
                leaf.values.append(value)
                node.children.put(key[node.end], leaf)
                return
            agree = _agreement(child.key, key, child.start, child.end)
            if agree < child.end:  # fork within the child's stretch
                fork = Node(key, child.start, agree)
                child.start = agree
                fork.children.put(child.key[agree], child)
                node.children.put(key[node.end], fork)
                child = fork
            node = child
        node.values.append(value)
