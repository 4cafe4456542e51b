"""Removal of repeated passages, found by hashes of word windows.

As in a relative Lempel-Ziv parse, documents are factored into passages copied
from earlier text, but sources are looked up by window, not by greedy longest match.  The
reference index is spread over the cluster: a stretch of text is filed under the
smallest five-word hash inside each of its 20-word windows, so equal windows
always meet in one block, wherever they come from.  Stretches filed under a
hash that occurs once have no copy and are dropped before any window is sent.
Windows around a very common phrase are filed by their own hash instead, as only
equal ones need to meet.
Where a block holds an earlier copy, consecutive windows with consecutive sources
form one factor.  Windows across factor boundaries are looked up like all others, so a
passage pieced together from two sources goes only if it occurs as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import hash_words, mix, read_table, split_words, staged, text_slices, whole_groups, window_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
SLICE_BYTES = 8_000_000
CROWDED_PLACES = 50_000  # each files up to 16 windows
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
FACTORS = "anchor long, doc_id long, start int, words int, hashes binary, source_id long, source_start int"


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """Smallest (or by ``pick`` largest) of every ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        size += step
    return values


class Stretch:
    """The words of a slice of documents, in order of doc_id, with anchors and window owners."""

    def __init__(self, doc_ids: np.ndarray, texts: list[bytes], window: int):
        order = np.argsort(doc_ids, kind="stable")
        self.doc_ids = doc_ids[order]
        self.words, self.first = hash_words([texts[i] for i in order])
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.order, self.span = order, window - ANCHOR_WORDS + 1
        self.grams = window_hashes(self.words, ANCHOR_WORDS)
        self.anchors = sliding(self.grams, self.span)
        count = len(self.anchors)
        self.inside = self.owner[:count] == self.owner[window - 1:] if count else np.empty(0, bool)

    def places(self) -> np.ndarray:
        """Positions of the five-word hashes that file some window."""
        if not len(self.anchors):
            return np.empty(0, np.int64)
        filed = np.where(self.inside, self.anchors, 0)
        edge = np.zeros(self.span - 1, np.uint64)
        return np.flatnonzero((sliding(np.concatenate([edge, filed, edge]), self.span, np.maximum) == self.grams)
                              & (self.grams > 0))


def repeated_anchors(docs: DataFrame, window: int, crowded_places: int) -> tuple[DataFrame, DataFrame]:
    """Filing hashes that occur more than once in the corpus, and those with more than ``crowded_places`` places.

    The first table holds their positions per document (``doc_id``, ``places``), the second the hashes (``anchor``).
    """

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["doc_id"].to_numpy()
            for begin, part in text_slices(frame["text"].tolist(), SLICE_BYTES):
                text = Stretch(ids[begin:begin + len(part)], part, window)
                place = text.places()
                value, at, count = np.unique(text.grams[place], return_inverse=True, return_counts=True)
                owner = text.owner[place]
                rows = pd.DataFrame({"anchor": text.grams[place].view(np.int64), "doc_id": text.doc_ids[owner],
                                     "place": (place - text.first[owner]).astype(np.int32), "known": False, "n": count[at]})
                # Repeated within this slice: one row asks for the other slices, the rest is settled here.
                again = count[at] > 1
                first = np.zeros(len(place), bool)
                first[np.unique(at, return_index=True)[1]] = True
                settled = rows[again].assign(known=True, n=0)
                settled["anchor"] = mix(np.flatnonzero(again).astype(np.uint64) + value[at[again]]).view(np.int64)
                yield pd.concat([rows[first], settled])

    def repeated(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last row may still find its equal in the next batch; it carries the count of its hash
        for frame in frames:
            if frame.empty:
                continue
            if held is not None:
                frame = pd.concat([held, frame], ignore_index=True)
            key, known = frame["anchor"].to_numpy(), frame["known"].to_numpy()
            same = np.flatnonzero((key[1:] == key[:-1]))
            found = known.copy()
            found[same] = found[same + 1] = True
            yield frame[found][["doc_id", "place"]].rename(columns={"doc_id": "id"})
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            total = np.add.reduceat(frame["n"].to_numpy(), starts)
            yield crowded(key[starts[:-1]], total[:-1])
            held = frame.iloc[-1:].assign(n=total[-1])
        if held is not None:
            yield crowded(held["anchor"].to_numpy(), held["n"].to_numpy())

    def crowded(anchor: np.ndarray, total: np.ndarray) -> pd.DataFrame:
        """Crowded hashes, told from documents by a place below zero."""
        return pd.DataFrame({"id": anchor[total > crowded_places], "place": np.int32(-1)})

    filed = docs.select("doc_id", "text").mapInPandas(file, "anchor long, doc_id long, place int, known boolean, n long")
    found = staged(filed.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(repeated, "id long, place int"),
                   "repeated-anchors")
    places = found.where("place >= 0").groupBy(F.col("id").alias("doc_id")).agg(F.collect_set("place").alias("places"))
    return places, staged(found.where("place < 0").select(F.col("id").alias("anchor")), "crowded-anchors")


def earlier_copies(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For every window the index of its first occurrence by document and start."""
    order = np.lexsort((start, doc, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    source = np.empty(len(order), np.int64)
    source[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return source


def factor_rows(doc: np.ndarray, start: np.ndarray, source: np.ndarray, anchor: np.ndarray, window: int) -> pd.DataFrame:
    """Join consecutive copied windows with consecutive sources to factors."""
    copied = np.flatnonzero((doc[source] != doc) | (start[source] != start))
    d, s, sd, ss = doc[copied], start[copied], doc[source[copied]], start[source[copied]]
    cut = np.ones(len(copied), bool)
    cut[1:] = (d[1:] != d[:-1]) | (s[1:] != s[:-1] + 1) | (sd[1:] != sd[:-1]) | (ss[1:] != ss[:-1] + 1)
    begin = np.flatnonzero(cut)
    length = np.diff(np.append(begin, len(copied))) + window - 1
    return pd.DataFrame({"anchor": mix(anchor[copied[begin]] + s[begin].astype(np.uint64)).view(np.int64),
                         "doc_id": d[begin], "start": s[begin].astype(np.int32), "words": length.astype(np.int32),
                         "hashes": None, "source_id": sd[begin], "source_start": ss[begin].astype(np.int32)})


def with_id(docs: DataFrame) -> DataFrame:
    """The rows that have a doc_id; every join starts from these, so texts are shuffled once and used again."""
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL")


def filed_windows(known: DataFrame, window: int, crowded_places: int) -> DataFrame:
    """Factors settled within a slice, and runs of windows (``hashes``) that still ask the other slices under ``anchor``."""

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, places = frame["doc_id"].to_numpy(), frame["places"].to_numpy()
            for begin, part in text_slices(frame["text"].tolist(), SLICE_BYTES):
                text = Stretch(ids[begin:begin + len(part)], part, window)
                marked = np.full(len(text.grams), _NONE)
                at = np.concatenate([text.first[i] + np.asarray(places[begin + j], np.int64)
                                     for i, j in enumerate(text.order)])
                at = at[at < len(marked)]
                marked[at] = text.grams[at]
                rows = np.flatnonzero((sliding(marked, text.span) == text.anchors) & text.inside)
                if not len(rows):
                    continue
                owner = text.owner[rows]
                doc, start = text.doc_ids[owner], rows - text.first[owner]
                hashes, anchor = window_hashes(text.words, window)[rows], text.anchors[rows]
                source = earlier_copies(hashes, doc, start)
                yield factor_rows(doc, start, source, anchor, window)
                # Each distinct window asks the other slices once, in runs under one anchor.
                asks = np.flatnonzero(source == np.arange(len(rows)))
                cut = np.ones(len(asks), bool)
                cut[1:] = (np.diff(rows[asks]) != 1) | (anchor[asks][1:] != anchor[asks][:-1]) | (np.diff(owner[asks]) != 0)
                first = np.flatnonzero(cut)
                blob, ends = hashes[asks].tobytes(), np.append(first[1:], len(asks))
                yield pd.DataFrame({"anchor": anchor[asks[first]].view(np.int64), "doc_id": doc[asks[first]],
                                    "start": start[asks[first]].astype(np.int32), "words": 0,
                                    "hashes": [blob[8 * a:8 * b] for a, b in zip(first.tolist(), ends.tolist())],
                                    "source_id": 0, "source_start": 0})

    places, crowded = repeated_anchors(known, window, crowded_places)
    asked = known.join(places, "doc_id").mapInPandas(look_up, FACTORS)
    one = "substring(hashes, 8 * i + 1, 8)"
    runs = F.expr(f"""IF(crowded AND hashes IS NOT NULL,
        transform(sequence(0, CAST(length(hashes) / 8 AS int) - 1),
                  i -> struct(xxhash64({one}) AS anchor, start + i AS start, {one} AS hashes)),
        array(struct(anchor, start, hashes)))""")
    return asked.join(crowded.withColumn("crowded", F.lit(True)), "anchor", "left").select(
        "doc_id", "words", "source_id", "source_start", F.explode(runs).alias("run")).select(
        "run.anchor", "doc_id", "run.start", "words", "run.hashes", "source_id", "source_start")


def find_factors(docs: DataFrame, window: int = WINDOW_WORDS, crowded_places: int = CROWDED_PLACES) -> DataFrame:
    """Passages of at least ``window`` words that also start earlier in the corpus.

    One row per factor: ``doc_id``, ``start`` and ``words`` in words, and where
    its copy begins (``source_id``, ``source_start``).  Earlier means a smaller
    doc_id, or an earlier start in the same document; copies may overlap.
    Rows that repeat a doc_id count as one document.
    """

    def resolve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "anchor"):
            settled = frame["hashes"].isna()
            yield frame[settled]
            asked = frame[~settled]
            if len(asked):
                count = asked["hashes"].map(len).to_numpy() // 8
                hashes = np.frombuffer(b"".join(asked["hashes"]), np.uint64)
                within = np.arange(len(hashes)) - np.repeat(np.cumsum(count) - count, count)
                doc = np.repeat(asked["doc_id"].to_numpy(), count)
                start = np.repeat(asked["start"].to_numpy(np.int64), count) + within
                yield factor_rows(doc, start, earlier_copies(hashes, doc, start), hashes, window)

    columns = [c.split()[0] for c in FACTORS.split(", ")]
    asked = filed_windows(with_id(docs), window, crowded_places)
    found = asked.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(resolve, FACTORS)
    return found.select(*(c for c in columns if c not in ("anchor", "hashes")))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, crowded_places: int = CROWDED_PLACES) -> DataFrame:
    """Remove the words of all copied passages: ``doc_id``, ``kept_text``, ``n_words`` and ``n_removed``.

    Kept words are joined by single blanks.  A null or empty text has no words.
    A row without doc_id keeps all of them.  Other input columns are ignored.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            factors = frame["factors"].to_numpy()
            for begin, part in text_slices(frame["text"].tolist(), SLICE_BYTES):
                joined, starts, ends, first = split_words(part)
                texts, words, removed = [], np.diff(first), []
                for i, raw in enumerate(part):
                    drop = np.zeros(words[i] + 1, np.int64)
                    for factor in factors[begin + i] if factors[begin + i] is not None else ():
                        drop[factor["start"]] += 1
                        drop[factor["start"] + factor["words"]] -= 1
                    gone = np.cumsum(drop[:-1]) > 0
                    removed.append(int(gone.sum()))
                    split = raw.split()
                    texts.append(b" ".join(split if not removed[-1] else
                                           [w for w, g in zip(split, gone.tolist()) if not g]).decode("utf-8", "replace"))
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[begin:begin + len(part)].to_numpy(), "kept_text": texts,
                                    "n_words": words, "n_removed": removed})

    factors = find_factors(docs, window, crowded_places).groupBy("doc_id").agg(F.collect_list(F.struct("start", "words")).alias("factors"))
    nothing = F.lit(None).cast(factors.schema["factors"].dataType)
    whole = docs.select("doc_id", "text").where("doc_id IS NULL").withColumn("factors", nothing)
    schema = "doc_id long, kept_text string, n_words long, n_removed long"
    return with_id(docs).join(factors, "doc_id", "left").mapInPandas(cut, schema).unionByName(whole.mapInPandas(cut, schema))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 or more words that occur earlier in the corpus."""
    return drop_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
