"""Text quality by a byte-level convolutional network in numpy.

Bytes are embedded, learned filters slide over the whole text, and each filter
keeps its strongest response in every chunk.  Chunks overlap by half.  Their mean
gives one probability for the document, so a very long text counts as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import read_table, text_slices

FIT_DOCUMENTS = 3_000
STEP_CHUNKS = 4  # chunks of a text that one training step sees; every step draws others
STEPS, BATCH = 500, 48
CHUNK = 512
WIDTH, FILTERS, DEPTH = 6, 16, 8


@dataclass
class ByteNetwork:
    """Byte embedding, filters over ``WIDTH`` bytes, and the weights that combine their responses."""

    letters: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # WIDTH x DEPTH x FILTERS
    bias: np.ndarray
    out: np.ndarray
    level: np.ndarray

    @classmethod
    def start(cls, seed: int = 7) -> "ByteNetwork":
        luck = np.random.default_rng(seed)
        return cls(luck.normal(0, 1, (256, DEPTH)), luck.normal(0, 0.15, (WIDTH, DEPTH, FILTERS)),
                   np.zeros(FILTERS), luck.normal(0, 0.3, FILTERS), np.zeros(1))

    def parts(self) -> list[np.ndarray]:
        return [self.letters, self.filters, self.bias, self.out, self.level]

    def tables(self) -> np.ndarray:
        """Response of every filter to every byte at each place under it."""
        return np.einsum("bd,wdf->wbf", self.letters, self.filters).astype(np.float32)

    def gradients(self, chunks: np.ndarray, owner: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Loss gradients for a batch: chunks of bytes, the document of each, and the documents' labels."""
        tables, places = self.tables(), chunks.shape[1] - WIDTH + 1
        response = sum(tables[w][chunks[:, w:w + places]] for w in range(WIDTH))
        best = response.argmax(1)
        top = np.take_along_axis(response, best[:, None], 1)[:, 0] + self.bias
        count = np.bincount(owner, minlength=len(y))
        mean = np.zeros((len(y), FILTERS))
        np.add.at(mean, owner, np.maximum(top, 0))
        mean /= count[:, None]
        miss = (1 / (1 + np.exp(-(mean @ self.out + self.level))) - y) / len(y)
        back = (miss[:, None] * self.out / count[:, None])[owner] * (top > 0)
        by_byte = np.zeros(tables.shape)
        rows, filters = np.arange(len(chunks))[:, None], np.arange(FILTERS)
        for w in range(WIDTH):
            np.add.at(by_byte[w], (chunks[rows, best + w], filters), back)
        return [np.einsum("wbf,wdf->bd", by_byte, self.filters), np.einsum("wbf,bd->wdf", by_byte, self.letters),
                back.sum(0), mean.T @ miss, np.array([miss.sum()])]

    def fit(self, chunks: np.ndarray, owner: np.ndarray, y: np.ndarray, steps: int = STEPS, batch: int = BATCH) -> None:
        """Adam steps on random texts and random chunks of each; ``owner`` is sorted."""
        luck, first = np.random.default_rng(11), np.searchsorted(owner, np.arange(len(y) + 1))
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parts()]
        for step in range(1, steps + 1):
            chosen = luck.choice(len(y), min(batch, len(y)), replace=False)
            drawn = [first[i] + luck.permutation(first[i + 1] - first[i])[:STEP_CHUNKS] for i in chosen]
            rows, of = np.concatenate(drawn), np.repeat(np.arange(len(chosen)), [len(d) for d in drawn])
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for part, slope, (m, v) in zip(self.parts(), self.gradients(chunks[rows], of, y[chosen]), moments):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope ** 2 - v)
                part -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8) + 1e-5 * part

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability per text; every byte is read, whatever the length."""
        tables, half, out = self.tables(), CHUNK // 2, np.empty(len(texts))
        for begin, part in text_slices(texts):
            # Each text ends in zeros under the filters' overhang; halves never hold bytes of two texts.
            raw = np.frombuffer(b"".join(t + bytes(WIDTH) for t in part) + bytes(WIDTH), np.uint8)
            length = np.array([len(t) + WIDTH for t in part])
            first = np.cumsum(length) - length
            halves = -(-length // half)
            starts = np.repeat(first - half * (np.cumsum(halves) - halves), halves) + half * np.arange(halves.sum())
            ends = np.append(starts[1:], length.sum())
            top = np.empty((len(starts), FILTERS), np.float32)
            for a in range(0, len(starts), 128):
                cut = starts[a:a + 128]
                low, high = cut[0], ends[min(a + 128, len(starts)) - 1]
                response = tables[0][raw[low:high]]
                for w in range(1, WIDTH):
                    response += tables[w][raw[low + w:high + w]]
                top[a:a + 128] = np.maximum.reduceat(response, cut - low, axis=0)
            owner = np.repeat(np.arange(len(part)), halves)
            last = np.append(owner[1:] != owner[:-1], True)
            chunk = np.where(last[:, None], top, np.maximum(top, np.roll(top, -1, axis=0)))
            counted = ~last | (halves[owner] == 1)  # the last half is part of the chunk before it
            mean = np.zeros((len(part), FILTERS))
            np.add.at(mean, owner[counted], np.maximum(chunk[counted] + self.bias, 0))
            mean /= np.maximum(halves - 1, 1)[:, None]
            out[begin:begin + len(part)] = 1 / (1 + np.exp(-(mean @ self.out + self.level)))
        return out


def fit_quality(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ByteNetwork:
    """Train on at most ``fit_documents`` labelled rows, on chunks from all over their texts.

    A text brings as many random chunks as training will draw from it: all of
    them, unless it is very long.

    Rows whose crc32(doc_id) leaves a remainder of one when divided by three are
    never used; of the others those with the lowest hash are taken.  Without
    labelled rows the network keeps its random start.
    """
    usable = labels.where("quality IN (0, 1) AND crc32(CAST(doc_id AS string)) % 3 != 1") \
        .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents)
    draws = STEP_CHUNKS * max(8, -(-2 * STEPS * BATCH // fit_documents))  # twice what a text needs on average

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = CHUNK + WIDTH - 1
        for frame in frames:
            rows = []
            for doc, text, y in zip(frame["doc_id"], frame["text"], frame["quality"]):
                raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
                places = np.linspace(0, max(0, len(raw) - CHUNK), max(1, -(-len(raw) // CHUNK))).astype(int)
                for at in np.random.default_rng(doc % 2 ** 32).permutation(places)[:draws]:
                    rows.append((doc, y, raw[at:at + size].ljust(size, b"\0")))
            yield pd.DataFrame(rows, columns=["doc_id", "quality", "chunk"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(
        cut, "doc_id long, quality int, chunk binary").toPandas().sort_values(["doc_id", "chunk"])
    network = ByteNetwork.start()
    if len(sample):
        documents, owner = np.unique(sample["doc_id"], return_inverse=True)
        y = np.zeros(len(documents))
        y[owner] = sample["quality"]
        chunks = np.frombuffer(b"".join(sample["chunk"]), np.uint8).reshape(len(sample), -1)
        network.fit(chunks, owner, y)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``quality`` (0 to 1, higher: better text) of every row; null text counts as empty."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "quality": network.score(frame["text"].tolist())})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, quality double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the byte network."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels"))).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"),
        F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))
