"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of five-word shingles.  Each set is embedded as 64 minwise
tokens.  In every tree a node chooses one or two token positions at random and
branches its documents by their tokens there; a pair of similarity s follows
the same branch with chance s each time.  Nodes small enough are compared
exhaustively, larger ones branch again, and independent trees repeat the search
until a pair is found with the chance asked for.  Links found on tokens only gather
candidates: every group of candidates is then compared on full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import group_bounds, hash_words, mix, read_table, staged, text_slices, whole_groups, window_hashes
from ledgerloom.llm.components import connected

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
TOKENS = 64
RECALL = 0.998  # of pairs at the lowest similarity, if all their nodes stay large; higher otherwise
NODE_DOCUMENTS = 200
THINNED_FACTOR = 10  # times as many are compared in a node once near copies are thinned out
FIRST_DEPTH = 3  # of the nodes whose size is looked at first
MAYBE_SIMILAR = 0.55  # of the tokens; four standard deviations below the similarity asked for
BLOCK_SHINGLES = 2_000_000
FEW_SETS = 200  # compared without an index

_FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, in order and sorted within each, and how many each text has."""
    words, first = hash_words([t.lower() for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    shingles = window_hashes(words, width)
    inside = owner[:len(shingles)] == owner[width - 1:] if len(shingles) else np.empty(0, bool)
    shingles, owners = shingles[inside], owner[:len(inside)][inside]
    length = np.diff(first)
    short = np.flatnonzero((length > 0) & (length < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(width - 1):
            more = length[short] > i
            whole[more] = mix(whole[more] * np.uint64(31) + words[first[short[more]] + i] + np.uint64(1))
        shingles, owners = np.concatenate([shingles, whole]), np.concatenate([owners, short])
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], np.bincount(owners[new], minlength=len(texts))


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, two checksums of its shingle set, and its minwise ``tokens`` (null if empty)."""

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin, part in text_slices(frame["text"].tolist()):
                shingles, count = shingle_sets(part)
                filled = np.flatnonzero(count)
                starts = (np.cumsum(count) - count)[filled]
                sums, marks = np.zeros((2, len(part)), np.uint64)
                tokens = np.full(len(part), None, object)
                if len(filled):
                    sums[filled] = np.add.reduceat(mix(shingles), starts)
                    marks[filled] = np.bitwise_xor.reduceat(mix(shingles + np.uint64(1)), starts)
                    lowest = np.stack([np.minimum.reduceat(((shingles * f) >> np.uint64(32)).astype("<u4"), starts)
                                       for f in _FACTORS], axis=1)
                    tokens[filled] = [row.tobytes() for row in lowest]
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[begin:begin + len(part)].to_numpy(),
                                    "n_shingles": count, "set_sum": sums.view(np.int64),
                                    "set_mark": marks.view(np.int64), "tokens": tokens})

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, set_sum long, set_mark long, tokens binary")


def trees_needed(recall: float, similarity: float) -> int:
    """How many trees find a pair of ``similarity`` (above 0.5) with chance ``recall``, however deep its nodes lie."""
    together = (2 * similarity - 1) / similarity ** 2  # limit over many levels that all branch twice
    for _ in range(FIRST_DEPTH):
        parted = 1 - similarity * together
        together = 1 - (2 * parted + parted ** 2) / 3
    return math.ceil(math.log(1 - recall) / math.log(max(1 - together, 1e-9)))


def branch(tokens: np.ndarray, node: np.ndarray, all_twice: bool) -> tuple[np.ndarray, np.ndarray]:
    """The children that documents with these ``tokens`` reach from their ``node``, and the row each belongs to.

    Which positions a node branches on follows from the node alone, so every
    document finds its own way without knowing the others.  One node in three
    takes a second position, or every node if ``all_twice``.
    """
    luck = mix(node + np.uint64(1))
    first = (luck % np.uint64(TOKENS)).astype(np.int64)
    twice = np.arange(len(node)) if all_twice else np.flatnonzero((luck >> np.uint64(32)) % np.uint64(3) == 0)
    second = (first[twice] + 1 + ((luck[twice] >> np.uint64(48)) % np.uint64(TOKENS - 1)).astype(np.int64)) % TOKENS
    rows, position = np.concatenate([np.arange(len(node)), twice]), np.concatenate([first, second])
    token = tokens[rows, position].astype(np.uint64) + (position.astype(np.uint64) << np.uint64(40))
    return rows, mix(node[rows] + mix(token))


def token_rows(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<u4").reshape(-1, TOKENS)


def first_nodes(sketches: DataFrame, trees: int) -> DataFrame:
    """The nodes (``node``, ``doc_id``) that documents reach at ``FIRST_DEPTH`` of every tree."""

    def descend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tokens, doc = token_rows(frame["tokens"]), frame["doc_id"].to_numpy()
            for root in mix(np.arange(1, trees + 1, dtype=np.uint64)):
                rows, node = np.arange(len(doc)), np.full(len(doc), root)
                for _ in range(FIRST_DEPTH):
                    at, node = branch(tokens[rows], node, False)
                    rows = rows[at]
                yield pd.DataFrame({"node": node.view(np.int64), "doc_id": doc[rows]})

    return sketches.select("doc_id", "tokens").mapInPandas(descend, "node long, doc_id long").distinct()


def next_nodes(nodes: DataFrame, sketches: DataFrame) -> DataFrame:
    """The children of ``nodes`` (``node``, ``doc_id``) below the first depth."""

    def descend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows, node = branch(token_rows(frame["tokens"]), frame["node"].to_numpy().view(np.uint64), True)
            yield pd.DataFrame({"node": node.view(np.int64), "doc_id": frame["doc_id"].to_numpy()[rows]})

    rows = nodes.join(sketches.select("doc_id", "tokens"), "doc_id").select("node", "doc_id", "tokens")
    return rows.mapInPandas(descend, "node long, doc_id long").distinct()


def token_stars(cells: DataFrame, sketches: DataFrame) -> DataFrame:
    """Groups of documents that share most tokens, within each ``cell`` of ``cells`` (``cell``, ``node``, ``doc_id``).

    Returns ``node``, ``a``, ``b``: every member ``b`` of a group, itself included, with the document ``a`` that stands for it.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "cell"):
            tokens, doc = token_rows(frame["tokens"]), frame["doc_id"].to_numpy()
            leader = np.arange(len(doc))
            for a, b in group_bounds(frame["cell"].to_numpy()):
                left = np.arange(a, b)
                while len(left) > 1:  # grow one group of similar documents after another
                    reached, left = left[:1], left[1:]
                    first = reached[0]
                    while len(reached) and len(left):
                        near = (tokens[left] == tokens[reached[0]]).mean(1) >= MAYBE_SIMILAR
                        leader[left[near]] = first
                        reached, left = np.concatenate([reached[1:], left[near]]), left[~near]
            yield pd.DataFrame({"node": frame["node"], "a": doc[leader], "b": doc})

    rows = cells.join(sketches.select("doc_id", "tokens"), "doc_id").select("cell", "node", "doc_id", "tokens")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, "node long, a long, b long")


def candidate_links(sketches: DataFrame, trees: int, node_documents: int = NODE_DOCUMENTS) -> DataFrame:
    """Links ``a``, ``b`` between documents that share a small node and most of their tokens.

    Within a node each group of similar documents is linked as a star.  Crowded
    nodes mostly hold near copies of a few texts.  They are dealt into parts, and only one document of each group
    found there stays in the node.  What stays is compared as soon as it is
    few, else it branches again, so unlike documents part ways at last.
    """
    nodes, thinned = staged(first_nodes(sketches, trees), "nodes"), False
    cells, links = None, None
    while True:
        sizes = staged(nodes.groupBy("node").count().where("count > 1"), "node-sizes")
        most = node_documents * (THINNED_FACTOR if thinned else 1)
        small = nodes.join(sizes.where(F.col("count") <= most), "node").selectExpr("node AS cell", "node", "doc_id")
        cells = small if cells is None else cells.unionByName(small)
        crowded = sizes.where(F.col("count") > most)
        if crowded.isEmpty():
            break
        inside = nodes.join(crowded, "node")
        if thinned:
            nodes, thinned = staged(next_nodes(inside, sketches), "nodes"), False
            continue
        part = F.pmod(F.xxhash64("node", "doc_id"), F.ceil(2 * F.col("count") / node_documents))
        stars = staged(token_stars(inside.select(F.xxhash64("node", part).alias("cell"), "node", "doc_id"), sketches), "stars")
        found = stars.where("a != b").select("a", "b")
        links = found if links is None else links.unionByName(found)
        nodes, thinned = stars.where("a = b").selectExpr("node", "b AS doc_id"), True
    last = token_stars(cells, sketches).where("a != b").select("a", "b")
    return (last if links is None else links.unionByName(last)).distinct()


def full_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the full shingle set to every row of ``members`` (``doc_id``, ``cell``, ``stray``), grouped by ``cell``."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin, part in text_slices(frame["text"].tolist()):
                shingles, count = shingle_sets(part)
                ends = np.cumsum(count)
                out = frame.iloc[begin:begin + len(part)][["doc_id", "cells"]].copy()
                out["shingles"] = [shingles[e - n:e].tobytes() for e, n in zip(ends.tolist(), count.tolist())]
                yield out

    asked = members.groupBy("doc_id").agg(F.collect_list(F.struct("cell", "stray")).alias("cells"))
    texts = docs.select("doc_id", "text").join(asked, "doc_id")
    sets = texts.mapInPandas(add, "doc_id long, cells array<struct<cell:long,stray:boolean>>, shingles binary")
    return (sets.select("doc_id", "shingles", F.explode("cells").alias("c")).select("c.cell", "c.stray", "doc_id", "shingles")
            .repartition("cell").sortWithinPartitions("cell"))


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places in the runs of these ``lengths`` that begin at ``starts``."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class CellSets:
    """The shingle sets of one cell.  Similar ones are found through the rarest shingles, then compared in full.

    Two sets with at least c shingles in common share one of the rarest
    n - c + 1 of each (n: its size).  At the similarity asked for, c is at least
    ``percent`` of the larger set, and ``2 * percent / (100 + percent)`` of the smaller.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.size = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.size) - self.size
        _, self.shingles, self.held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.marked = np.zeros(len(self.held_by), bool)
        self.indexed = 0  # sets in the index

    def build_index(self, sets: np.ndarray) -> None:
        if not self.indexed:  # number shingles from the rarest on, and sort each set
            number = np.empty(len(self.held_by), np.int64)
            number[np.argsort(self.held_by, kind="stable")] = np.arange(len(number))
            shingles = number[self.shingles]
            self.shingles = shingles[np.lexsort((shingles, np.repeat(np.arange(len(self.size)), self.size)))]
            self.as_larger = self.size + 1 + -self.percent * self.size // 100
            self.as_smaller = self.size + 1 + -2 * self.percent * self.size // (100 + self.percent)
        self.indexed, self.postings = len(sets), []
        for length in (self.as_smaller[sets], self.as_larger[sets]):
            shingles = self.shingles[runs(self.starts[sets], length)]
            order = np.argsort(shingles, kind="stable")
            self.postings.append((shingles[order], np.repeat(sets, length)[order]))

    def candidates(self, at: int) -> np.ndarray:
        found = []
        for (shingles, sets), length in zip(self.postings, (self.as_larger[at], self.as_smaller[at])):
            own = self.shingles[self.starts[at]:self.starts[at] + length]
            first = np.searchsorted(shingles, own)
            found.append(sets[runs(first, np.searchsorted(shingles, own, "right") - first)])
        return np.unique(np.concatenate(found))

    def similar(self, at: int, among: np.ndarray) -> np.ndarray:
        """The sets similar to ``at`` of those that the mask ``among`` selects."""
        count = np.count_nonzero(among)
        if count <= FEW_SETS:
            rest = np.flatnonzero(among)
        else:
            if not count <= self.indexed <= 2 * count:
                self.build_index(np.flatnonzero(among))
            rest = self.candidates(at)
            rest = rest[among[rest]]
        size = self.size
        rest = rest[100 * np.minimum(size[rest], size[at]) >= self.percent * np.maximum(size[rest], size[at])]
        own = self.shingles[self.starts[at]:self.starts[at] + size[at]]
        self.marked[own] = True
        common = np.array([self.marked[self.shingles[self.starts[i]:self.starts[i] + size[i]]].sum() for i in rest], np.int64)
        self.marked[own] = False
        return rest[100 * common >= self.percent * (size[rest] + size[at] - common)]


def similar_pairs(sets: list[np.ndarray], stray: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that join all similar sets, or if there are any strays, every stray with each other set it resembles."""
    cell, open_sets = CellSets(sets, percent), ~stray
    if stray.any():
        for at in np.flatnonzero(stray).tolist():
            yield from ((at, i) for i in cell.similar(at, open_sets).tolist())
        return
    for first in range(len(sets)):
        queue = [first] if open_sets[first] else []
        open_sets[first] = False
        while queue:
            at = queue.pop()
            near = cell.similar(at, open_sets)
            open_sets[near] = False
            queue += near.tolist()
            yield from ((at, i) for i in near.tolist())


def compare_sets(percent: int):
    """Exact comparison of the sets of each cell by ``similar_pairs``."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "cell"):
            doc, stray, found = frame["doc_id"].to_numpy(), frame["stray"].to_numpy(), []
            for a, b in group_bounds(frame["cell"].to_numpy()):
                sets = [np.frombuffer(s, np.uint64) for s in frame["shingles"].iloc[a:b]]
                found += [(doc[a + i], doc[a + j]) for i, j in similar_pairs(sets, stray[a:b], percent)]
            yield pd.DataFrame(found, columns=["a", "b"])

    return compare


def confirmed_links(docs: DataFrame, clusters: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links on full sets that join all similar documents of each candidate cluster (``doc_id``, ``cluster``, ``n_shingles``).

    A cluster beyond ``block_shingles`` is dealt into blocks.  One document of
    each group found there then stands for it in the next round, until one
    block is left or hardly any groups join.  Groups may also touch through
    documents that do not stand for them, so all that is still apart from its
    cluster's largest group is compared with every block at last.
    """
    compare = compare_sets(percent)
    links, dealt_clusters, open_rows = None, None, clusters
    while True:
        blocks = open_rows.groupBy("cluster").agg(
            F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"), F.count("*").alias("rows")).where("rows > 1")
        dealt = staged(open_rows.join(blocks, "cluster").withColumn(
            "cell", F.xxhash64("cluster", F.pmod(F.xxhash64("doc_id"), "blocks"))), "blocks")
        members = dealt.select("doc_id", "cell", F.lit(False).alias("stray"))
        found = staged(full_sets(docs, members).mapInPandas(compare, "a long, b long"), "confirmed")
        links = found if links is None else links.unionByName(found)
        split = dealt.where("blocks > 1")
        if dealt_clusters is None:  # later rounds only hold fewer documents of each
            dealt_clusters = split.select("cluster").distinct()
        if split.isEmpty():
            break
        groups = connected(found)
        heads = split.join(groups, split["doc_id"] == groups["node"], "left").where(
            "component IS NULL OR component = doc_id").select("doc_id", "cluster", "n_shingles")
        heads = staged(heads, "heads")
        if heads.count() > 0.5 * split.count():
            break
        open_rows = heads
    if dealt_clusters.isEmpty():
        return links
    # What is still apart from the largest group of a split cluster meets every block of it.
    groups = connected(links)
    placed = clusters.join(dealt_clusters, "cluster").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "part", F.coalesce("component", "doc_id"))
    largest = placed.groupBy("cluster", "part").count().groupBy("cluster").agg(
        F.max_by("part", F.struct("count", "part")).alias("main"), F.sum("count").alias("rows"))
    placed = staged(placed.join(largest, "cluster").join(
        clusters.groupBy("cluster").agg(F.ceil(2 * F.sum("n_shingles") / block_shingles).alias("blocks")), "cluster"), "placed")
    apart = placed.where("part != main")
    if apart.isEmpty():
        return links
    parts = apart.groupBy("cluster").agg(F.ceil(2 * F.sum("n_shingles") / block_shingles).alias("parts"))
    luck = "pmod(xxhash64(doc_id), {})"
    rows = placed.join(parts, "cluster").selectExpr(
        "doc_id", f"explode(transform(sequence(0, parts - 1), p -> xxhash64(cluster, {luck.format('blocks')}, p))) AS cell",
        "false AS stray")
    strays = apart.join(parts, "cluster").selectExpr(
        "doc_id", f"explode(transform(sequence(0, blocks - 1), b -> xxhash64(cluster, b, {luck.format('parts')}))) AS cell",
        "true AS stray")
    return links.unionByName(full_sets(docs, rows.unionByName(strays)).mapInPandas(compare, "a long, b long"))


def find_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT, recall: float = RECALL,
                         node_documents: int = NODE_DOCUMENTS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents that share at least ``percent`` of their joint five-word shingles.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links) and ``kept`` (whether that is its own).  A text
    of fewer than five words is one shingle.  A text without words, or null,
    links with nothing.  Rows with the same doc_id count as one document;
    a null doc_id links with nothing.  Other input columns are ignored.
    ``percent`` must be at least 75, for which the comparison of tokens is made.
    """
    if percent < SIMILAR_PERCENT:
        raise ValueError(f"percent must be at least {SIMILAR_PERCENT}")
    trees = trees_needed(recall, percent / 100)
    sketches = staged(sketch_documents(docs), "sketches")
    usable = sketches.where("doc_id IS NOT NULL AND tokens IS NOT NULL")
    same = usable.groupBy("n_shingles", "set_sum", "set_mark").agg(
        F.min_by(F.struct("doc_id", "tokens"), "doc_id").alias("first"))
    firsts = staged(same.select("first.*", "n_shingles", "set_sum", "set_mark"), "distinct-sets")
    copies = usable.join(firsts.withColumnRenamed("doc_id", "b").drop("tokens"), ["n_shingles", "set_sum", "set_mark"]) \
        .selectExpr("doc_id AS a", "b")
    clusters = connected(candidate_links(firsts, trees, node_documents)).withColumnsRenamed(
        {"node": "doc_id", "component": "cluster"}).join(firsts.select("doc_id", "n_shingles"), "doc_id")
    links = confirmed_links(docs, staged(clusters, "clusters"), percent, block_shingles)
    components = connected(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows, with all their columns, but for the near copies of a document with a smaller doc_id."""
    removed = find_near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(removed, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one to keep."""
    return find_near_duplicates(read_table(spark, folder, "documents"))
