"""Shared pieces of the corpus operators: staged tables, grouped batches and word hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_work_dir

U64 = np.uint64
_FACTOR = U64(0x9E3779B97F4A7C15)
_FACTOR2 = U64(0xC2B2AE3D27D4EB4F)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    A table that several later steps read is computed once, and a lost
    executor costs only the running stage.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> U64(32))) * _FACTOR
    x = (x ^ (x >> U64(29))) * _FACTOR2
    return x ^ (x >> U64(32))


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Re-cut batches sorted by ``key`` so that no group is split between two of them."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        if held and held[-1][key].iloc[-1] == keys[-1]:
            held.append(frame)
            continue
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        held.append(frame.iloc[:cut])
        yield pd.concat(held, ignore_index=True)
        held = [frame.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def group_bounds(keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    if not len(keys):
        return []
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return list(zip(cuts[:-1], cuts[1:]))


def text_slices(texts: list[str | None], most_bytes: int = 4_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts (null: empty) in slices of about ``most_bytes``, each with its first index."""
    first, size, part = 0, 0, []
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if text else b""
        part.append(raw)
        size += len(raw) + 1
        if size >= most_bytes:
            yield first, part
            first, size, part = i + 1, 0, []
    if part:
        yield first, part


def split_words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The texts joined, start and end of every word in it, and which word each text begins with.

    A word is a run of bytes other than blank, tab, line feed, vertical tab,
    form feed and carriage return.  The last array has one entry more than
    there are texts.
    """
    joined = b"\n".join([b"", *texts, b"\0" * 8])
    raw = np.frombuffer(joined, np.uint8)
    blank = (raw == 32) | ((raw - np.uint8(9)) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[:-1:2], edges[1::2]  # the padding word at the end has no end
    size = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    return joined, starts, ends, np.searchsorted(starts, np.concatenate([[1], 1 + np.cumsum(size)]))


def hash_spans(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans of a text that ends with eight spare bytes."""
    eight = np.ndarray((len(joined) - 7,), "<u8", joined, 0, (1,))
    length = ends - starts
    hashes = length.astype(np.uint64) * _FACTOR2
    masks = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
    rows, at, left = slice(None), starts, length
    while len(at):
        hashes[rows] = mix(hashes[rows] ^ (eight[at] & masks[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and which word each text begins with."""
    joined, starts, ends, first_words = split_words(texts)
    return hash_spans(joined, starts, ends), first_words


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words; shorter by ``width - 1`` than ``words``."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # Doubling: hashes of 1, 2, 4, ... words are combined to the width asked for.
    total, covered, power, block = None, 0, 1, words
    while True:
        if width & power:
            part = block[covered:covered + n]
            total = mix(part) if total is None else mix(total * _FACTOR + part)
            covered += power
        if covered == width:
            return total
        block = mix(block[:-power] * _FACTOR + block[power:])
        power *= 2
