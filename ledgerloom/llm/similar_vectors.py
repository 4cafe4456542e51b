"""Near-duplicate embeddings by randomised-rotation binary codes.

A vector is rotated at random several times and kept as the signs of its
coordinates, one bit each, in two halves that know nothing of each other.  With
each half goes a correction factor, the inner product of the vector and what its
signs stand for.  One vector's first half against the other's second half, divided
by both factors, is an unbiased estimate of their inner product, and the spread
of the halves bounds its error.  Which vectors meet at all follows from samples of
the same bits, in as many tables as the recall asks for.  Only codes are sent to the
tables; whole vectors follow for those with a pair whose bound reaches the
threshold, which is then computed exactly.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import group_bounds, mix, read_table, staged, whole_groups
from ledgerloom.llm.components import connected

LEAST_COSINE = 0.95
RECALL = 0.999
CELL_VECTORS = 200
BLOCK_VECTORS = 2_000
HALF_BITS = 256  # at least so many signs in each half of a code
ERROR_WIDTH = 4.0  # deviations of the estimate that the bound covers


@functools.cache
def rotations(size: int, seed: int = 3) -> np.ndarray:
    """Two halves of random orthogonal matrices side by side, the same for every task."""
    luck, times = np.random.default_rng([seed, size]), math.ceil(HALF_BITS / size)
    return np.stack([np.hstack([np.linalg.qr(luck.normal(size=(size, size)))[0] for _ in range(times)]) for _ in range(2)])


def restore(signs: np.ndarray, size: int) -> np.ndarray:
    """What both halves of the codes (vector, half, bit) stand for: half, vector, coordinate."""
    turns = rotations(size)
    values = signs.astype(np.float32) * 2 - 1
    scale = math.sqrt(size) / turns.shape[2]
    return np.stack([values[:, half] @ turns[half].T.astype(np.float32) * np.float32(scale) for half in range(2)])


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of unit vectors (vector, half, bit), and per half the correction factor and the relative spread around it."""
    size = unit.shape[1]
    signs = np.stack([unit @ half > 0 for half in rotations(size)], axis=1)
    restored = restore(signs, size)
    factor = np.einsum("hij,ij->ih", restored, unit)
    spread = np.sqrt(np.maximum((restored ** 2).sum(2).T - factor ** 2, 0)) / factor
    return signs, np.hstack([factor, spread]).astype(np.float32)


def may_reach(signs: np.ndarray, factors: np.ndarray, size: int, least: float) -> np.ndarray:
    """Pairs of vectors whose inner product may reach ``least`` within the error bound of its estimate."""
    one, two = restore(signs, size) / factors[:, :2].T[:, :, None]
    estimate = one @ two.T
    # Only the part of a vector that lies across the other one adds error, and that is small for near copies.
    first, second = factors[:, 2, None] ** 2, factors[None, :, 3] ** 2
    across = np.float32(1 - least ** 2)
    estimate += np.float32(ERROR_WIDTH / math.sqrt(max(size - 1, 1))) * np.sqrt(across * (first + second) + first * second)
    return (estimate + estimate.T) / 2 + np.float32(1e-4) >= least


def table_keys(signs: np.ndarray, tables: int, bits: int, seed: int = 5) -> np.ndarray:
    """One key per vector and table: a sample of ``bits`` of its signs."""
    flat = signs.reshape(len(signs), -1)
    luck = np.random.default_rng([seed, flat.shape[1], bits])
    picked = np.stack([luck.choice(flat.shape[1], bits, replace=False) for _ in range(tables)])
    return flat[:, picked] @ (1 << np.arange(bits, dtype=np.int64))


def plan_tables(count: int, least: float, recall: float) -> tuple[int, int]:
    """Tables and bits so that cells stay small and a pair at the threshold meets with chance ``recall``.

    The tables sample one code, so the chance is taken over the number of signs in which such a pair differs.
    """
    bits = max(4, math.ceil(math.log2(max(count, 1) / CELL_VECTORS + 1)))
    total, apart = 2 * HALF_BITS, math.acos(least) / math.pi
    chance = np.array([math.comb(total, n) * apart ** n * (1 - apart) ** (total - n) for n in range(total + 1)])
    missed = 1 - (1 - np.arange(total + 1) / total) ** bits
    tables = 1
    while chance @ missed ** tables > 1 - recall:
        tables += 1
    return tables, bits


def unit_vectors(embeddings: pd.Series) -> np.ndarray:
    raw = np.stack(embeddings.to_numpy())
    unit = raw / np.abs(raw).max(1, keepdims=True)  # first, so that no square overflows
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE, recall: float = RECALL,
                 block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine is at least ``least``.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable) and ``kept``.  Equal vectors are
    compared once and counted as often as they occur.  Vectors that are null,
    empty, zero or hold a null or non-finite component link with nothing, as do
    vectors of different length.  Each row counts, also where a vec_id repeats;
    different vectors of one vec_id share the links that any of them has.
    """
    sound = F.expr("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) "
                   "AND exists(embedding, x -> x != 0)")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where("vec_id IS NOT NULL").where(F.coalesce(sound, F.lit(False)))
    distinct = staged(usable.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()), "vectors")
    tables, bits = plan_tables(distinct.count(), least, recall)

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["embedding"].map(len)):
                signs, factors = encode(unit_vectors(part["embedding"]))
                keys = table_keys(signs, tables, bits).astype(np.uint64)
                cells = mix(mix(keys + (np.arange(tables, dtype=np.uint64) << np.uint64(40))) + np.uint64(size)).view(np.int64)
                packed = np.packbits(signs.reshape(len(part), -1), axis=1)
                yield pd.DataFrame({"node": part["node"], "size": size, "code": [c.tobytes() for c in packed],
                                    "factors": [f.tobytes() for f in factors], "cells": list(cells)})

    coded = staged(distinct.select("node", "embedding").mapInPandas(
        code, "node long, size int, code binary, factors binary, cells array<long>"), "vector-codes")
    dealt = coded.select("node", "size", "code", "factors", F.posexplode("cells").alias("place", "cell"))
    # A crowded cell is cut into blocks, and every pair of blocks meets in a cell of its own.
    crowded = coded.select(F.explode("cells").alias("cell")).groupBy("cell").count().where(F.col("count") > block_vectors)
    blocks = F.coalesce(F.ceil(F.col("count") / block_vectors), F.lit(1))
    met = (dealt.join(crowded, "cell", "left").withColumn("own", F.pmod(F.xxhash64("node"), blocks))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
           .withColumn("cell", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")))
           .withColumn("side", F.signum(F.col("own") - F.col("other")).cast("int"))
           .drop("count", "own", "other"))

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "cell"):
            asked = [np.empty(0, np.int64)]
            for a, b in group_bounds(frame["cell"].to_numpy()):
                if b - a > 1:
                    pairs = open_pairs(frame.iloc[a:b], least, tables, bits)
                    asked.append(a + np.flatnonzero(pairs.any(0) | pairs.any(1)))
            yield frame.iloc[np.concatenate(asked)]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "cell"):
            for a, b in group_bounds(frame["cell"].to_numpy()):
                yield compare_cell(frame.iloc[a:b], least, tables, bits)

    asked = met.repartition("cell").sortWithinPartitions("cell").mapInPandas(choose, met.schema)
    found = staged(asked.join(distinct, "node").repartition("cell").sortWithinPartitions("cell").mapInPandas(
        compare, "first long, near long, root long"), "vector-links")
    counts = found.groupBy("first").agg(F.sum("near").alias("near"))
    component = connected(found.selectExpr("first AS a", "root AS b")).withColumnRenamed("node", "first")
    grouped = (distinct.join(counts, "first", "left").join(component, "first", "left")
               .select("embedding", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "first").alias("component")))
    linked = usable.join(grouped, "embedding").select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = rows.where(F.col("vec_id").isNull() | ~F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def open_pairs(cell: pd.DataFrame, least: float, tables: int, bits: int) -> np.ndarray:
    """Pairs of one cell (above the diagonal) that may be linked and have not met in an earlier table."""
    size, place = int(cell["size"].iloc[0]), int(cell["place"].iloc[0])
    packed = np.frombuffer(b"".join(cell["code"]), np.uint8).reshape(len(cell), -1)
    signs = np.unpackbits(packed, axis=1, count=2 * rotations(size).shape[2]).reshape(len(cell), 2, -1)
    factors = np.frombuffer(b"".join(cell["factors"]), np.float32).reshape(len(cell), -1)
    side = cell["side"].to_numpy()
    pairs = np.triu(may_reach(signs, factors, size, least), 1)
    pairs &= (side[:, None] != side) | (side == 0)
    for earlier in table_keys(signs, tables, bits)[:, :place].T:
        pairs &= earlier[:, None] != earlier
    return pairs


def compare_cell(cell: pd.DataFrame, least: float, tables: int, bits: int) -> pd.DataFrame:
    """Links in one cell: per vector the linked rows not counted in an earlier table, and its local group."""
    unit, first, copies = unit_vectors(cell["embedding"]), cell["first"].to_numpy(), cell["copies"].to_numpy()
    i, j = np.nonzero(open_pairs(cell, least, tables, bits))
    near = np.zeros(len(i), bool)
    for k in range(0, len(i), 100_000):
        part = slice(k, k + 100_000)
        near[part] = np.einsum("ij,ij->i", unit[i[part]], unit[j[part]]) >= least
    i, j = i[near], j[near]
    count = np.bincount(i, copies[j], len(cell)) + np.bincount(j, copies[i], len(cell))
    root = np.arange(len(cell))
    while len(i):  # the smallest index spreads over the links
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            break
    hit = count > 0
    return pd.DataFrame({"first": first[hit], "near": count[hit].astype(np.int64), "root": first[root[hit]]})


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies and their group."""
    return link_vectors(read_table(spark, folder, "embeddings"))
