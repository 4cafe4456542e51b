"""Toxicity scores on restored text: a noisy-channel decoder undoes disguised words first.

Writers disguise words with look-alike digits and symbols, stretched letters
and blanks between letters.  Each suspicious word becomes a lattice of the
letters that its characters may stand for, and a Viterbi search picks the
reading that a character language model of the whole corpus finds likeliest.
The restored words and their stems are then weighed by how much more often
they occur in documents labelled toxic, and the sum gives the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import hash_spans, read_table, split_words, staged, text_slices

FIT_DOCUMENTS = 8_000
CHANCE = 1e-5
STEMS = (4, 5, 6)
# What a character of a disguised word may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = set(".-_*~'")
JOINTS = b"-_*~"  # separators that also part a word into longer pieces
LETTERS = 28  # word edge, a to z, any other letter
KEEP, SWAP, DROP, SQUEEZE = math.log(0.9), math.log(0.3), math.log(0.2), math.log(0.5)

_CLASS = np.zeros(256, np.uint8)  # 1 letter, 2 look-alike digit or symbol, 3 separator
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[[ord(c) for c in LOOKALIKES]] = 2
_CLASS[[ord(c) for c in SEPARATORS]] = 3
_LETTER = np.zeros(256, np.int32)
_LETTER[97:123] = range(1, 27)
_LETTER[192:256] = 27  # the first byte of a letter beyond a to z; its later bytes are left out
_JOINT = np.isin(np.arange(256), list(JOINTS))
_CORE = np.zeros(256, bool)
_CORE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def letter_code(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else 27


def letter_counts(docs: DataFrame) -> DataFrame:
    """How often each run of four letters occurs in all texts, word edges included: ``letters``, ``n``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LETTERS ** 4, np.int64)
        for frame in frames:
            for _, part in text_slices([t.lower() if isinstance(t, str) else None for t in frame["text"]]):
                raw = np.frombuffer(b"\n".join([b"", *part, b""]), np.uint8)
                code = _LETTER[raw[(raw < 128) | (raw >= 192)]]
                if len(code) > 3:
                    runs = ((code[:-3] * LETTERS + code[1:-2]) * LETTERS + code[2:-1]) * LETTERS + code[3:]
                    total += np.bincount(runs, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"letters": seen, "n": total[seen]})

    return docs.select("text").mapInPandas(count, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n"))


@dataclass
class Decoder:
    """Viterbi search for the likeliest reading of disguised words under the letter model."""

    chances: np.ndarray  # log probability of a letter after three others
    known: dict[str, str] = field(default_factory=dict)

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> "Decoder":
        table = np.zeros(LETTERS ** 4)
        table[counts["letters"].to_numpy(np.int64)] = counts["n"]
        table = table.reshape(LETTERS, LETTERS, LETTERS, LETTERS)
        shorter = table.sum((0, 1)) + 0.1
        backed_off = shorter / shorter.sum(-1, keepdims=True)
        smooth = table + 5 * backed_off
        return cls(np.log(smooth / smooth.sum(-1, keepdims=True)).astype(np.float32).ravel())

    def restore(self, word: str) -> str:
        """The likeliest letters behind ``word``; memory for earlier words is bounded."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 100_000:
                self.known.clear()
            found = self.known[word] = self._decode(word)
        return found

    def _decode(self, word: str) -> str:
        # A state is the last three letters; it holds its best cost and reading, as links to the letters before.
        states: dict[tuple[int, str], tuple[float, tuple | None]] = {(0, ""): (0.0, None)}
        last = ""
        for char in word:
            options = [(char, KEEP)] if char.isalpha() else [(c, SWAP) for c in LOOKALIKES.get(char, "")]
            drop = SQUEEZE if char == last else DROP if not char.isalpha() else None
            last = char
            following: dict[tuple[int, str], tuple[float, tuple | None]] = {}
            for (past, previous), (cost, path) in states.items():
                if drop is not None and (not char.isalpha() or previous == char):
                    held = following.get((past, previous))
                    if held is None or held[0] < cost + drop:
                        following[past, previous] = (cost + drop, path)
                for letter, price in options:
                    run = past * LETTERS + letter_code(letter)
                    reached = cost + price + float(self.chances[run])
                    key = (run % LETTERS ** 3, letter)
                    held = following.get(key)
                    if held is None or held[0] < reached:
                        following[key] = (reached, (letter, path))
            states = following
        ends = ((cost + float(self.chances[past * LETTERS]), path) for (past, _), (cost, path) in states.items())
        path = max(ends, key=lambda end: end[0])[1]
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters))


def restored_features(texts: list[bytes], decoder: Decoder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every restored word and its stems, the text each belongs to, and words per text."""
    joined, starts, ends, first = split_words(texts)
    raw = np.frombuffer(joined, np.uint8)
    kind = _CLASS[raw]
    # Words lose the punctuation around them.
    inner, outer = starts.copy(), ends.copy()
    for edge, step in ((inner, 1), (outer, -1)):
        rows = np.arange(len(edge))
        while len(rows):
            rows = rows[(inner[rows] < outer[rows]) & ~_CORE[raw[edge[rows] - (step < 0)]]]
            edge[rows] += step
    # Suspicious: a letter beside a look-alike, three equal letters in a row, a single letter between separators,
    # or a joint between letters.
    odd = np.zeros(len(raw), bool)
    odd[:-1] = (kind[:-1] + kind[1:] == 3) & (kind[:-1] * kind[1:] == 2)
    odd[:-2] |= (raw[:-2] == raw[1:-1]) & (raw[1:-1] == raw[2:]) & (kind[:-2] == 1) & (raw[:-2] < 128)
    odd[1:-1] |= (kind[:-2] == 3) & (kind[1:-1] == 1) & (kind[2:] == 3)
    odd[1:-1] |= (kind[:-2] == 1) & _JOINT[raw[1:-1]] & (kind[2:] == 1)
    places = np.flatnonzero(odd)
    at = np.searchsorted(starts, places, "right") - 1  # a look-alike may stand before the trimmed word
    suspects = np.unique(at[(at >= 0) & (places < ends[np.maximum(at, 0)])])
    texts_of = np.repeat(np.arange(len(texts)), np.diff(first))
    added: list[tuple[int, bytes]] = []
    for i in suspects.tolist():
        begin, end = int(inner[i]), int(outer[i])
        while begin > starts[i] and kind[begin - 1] == 2:  # look-alikes at the ends may be letters too
            begin -= 1
        while end < ends[i] and kind[end] == 2:
            end += 1
        word = joined[begin:end].decode("utf-8", "replace")
        added.append((texts_of[i], decoder.restore(word).encode("utf-8", "surrogatepass")))
    # Spelt out: four or more single letters in a row read as one word.  The first may be a word of its own.
    single = (outer - inner == 1) & (kind[np.minimum(inner, len(raw) - 1)] > 0)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], single.astype(np.int8), [0]])))
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        cuts = [begin, *(x for x in np.unique(texts_of[begin:end], return_index=True)[1][1:] + begin), end]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a >= 4:
                word = raw[inner[a:b]].tobytes().decode("ascii", "replace")
                added += [(texts_of[a], decoder.restore(w).encode("utf-8", "surrogatepass")) for w in (word, word[1:])]
    keep = outer > inner
    keep[suspects] = False
    inner, outer, owner = inner[keep], outer[keep], texts_of[keep]
    if added:
        more, more_start, more_end, more_first = split_words([w for _, w in added])
        extra = features_of(more, more_start, more_end)
        extra_owner = np.repeat(np.array([t for t, _ in added]), np.diff(more_first))
    else:
        extra, extra_owner = np.empty((1 + len(STEMS), 0), np.uint64), np.empty(0, np.int64)
    found = np.concatenate([features_of(joined, inner, outer), extra], axis=1)
    owner = np.concatenate([owner, extra_owner])
    return found.ravel(), np.tile(owner, len(found)), np.diff(first)


def features_of(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row for whole words and one for each stem length in bytes; a stem as long as its word is that word."""
    return np.stack([hash_spans(joined, starts, ends),
                     *(hash_spans(joined, starts, np.minimum(ends, starts + n)) for n in STEMS)])


@dataclass
class ToxicityModel:
    decoder: Decoder
    features: np.ndarray  # sorted
    weights: np.ndarray
    slope: np.ndarray = field(default_factory=lambda: np.array([-2.0, 1.0, 0.0]))

    def __post_init__(self) -> None:
        self.hint = np.zeros(1 << 20, bool)
        self.hint[self.features >> np.uint64(44)] = True

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Per text: the summed weight of its distinct toxic features, and its length in words, both as logs."""
        out = np.zeros((len(texts), 2))
        lowered = [t.lower() if isinstance(t, str) else None for t in texts]
        for begin, part in text_slices(lowered):
            found, owner, words = restored_features(part, self.decoder)
            maybe = self.hint[found >> np.uint64(44)]
            found, owner = found[maybe], owner[maybe]
            if len(self.features) and len(found):
                at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
                hit = self.features[at] == found
                pairs = np.unique(np.stack([owner[hit], at[hit]]), axis=1)
                out[begin:begin + len(part), 0] = np.bincount(pairs[0], self.weights[pairs[1]], len(part))
            out[begin:begin + len(part), 1] = words
        return np.log1p(out)

    def score(self, texts: list[str | None]) -> np.ndarray:
        x = self.evidence(texts)
        return 1 / (1 + np.exp(-(self.slope[0] + x @ self.slope[1:])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Letter model from all texts; feature weights from at most ``fit_documents`` labelled rows.

    Rows whose crc32(doc_id) is divisible by five are never used for fitting.
    Of the others those with the lowest hash are taken.  A feature counts if
    its documents are toxic more often than chance explains.  Without labelled
    rows of both kinds every score is that of a text without evidence.
    """
    decoder = Decoder.fit(letter_counts(docs).toPandas())
    usable = labels.where("toxic IN (0, 1) AND crc32(CAST(doc_id AS string)) % 5 != 0") \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents)
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    known = sample.where("doc_id IS NOT NULL AND pmod(xxhash64(doc_id, 1), 4) != 0")
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(decoder, np.empty(0, np.uint64), np.empty(0))

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lowered = [t.lower() if isinstance(t, str) else None for t in frame["text"]]
            label = frame["toxic"].to_numpy()
            for begin, part in text_slices(lowered):
                found, owner, _ = restored_features(part, decoder)
                order = np.lexsort((owner, found))
                found, owner = found[order], owner[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
                found, is_toxic = found[new], label[begin + owner[new]]
                feature, at = np.unique(found, return_inverse=True)
                yield pd.DataFrame({"feature": feature.view(np.int64),
                                    "toxic": np.bincount(at, is_toxic, len(feature)).astype(int),
                                    "n": np.bincount(at, minlength=len(feature))})

    share = toxic / (toxic + clean)
    surprise = (F.col("toxic") * F.log(F.col("toxic") / F.col("n") / share)
                + F.when(F.col("n") > F.col("toxic"), (F.col("n") - F.col("toxic"))
                         * F.log((1 - F.col("toxic") / F.col("n")) / (1 - share))).otherwise(0))
    table = (known.mapInPandas(tally, "feature long, toxic long, n long")
             .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
             .where(F.col("toxic") > share * F.col("n")).where(surprise > -math.log(CHANCE)).toPandas())
    weight = np.log((table["toxic"] + 0.5) / (toxic + 1)) - np.log((table["n"] - table["toxic"] + 0.5) / (clean + 1))
    feature = table["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(feature)
    model = ToxicityModel(decoder, feature[order], weight.to_numpy()[order])

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = model.evidence(frame["text"].tolist())
            yield pd.DataFrame({"found": x[:, 0], "words": x[:, 1], "toxic": frame["toxic"]})

    rest = sample.where("pmod(xxhash64(doc_id, 1), 4) = 0")
    measured = rest.mapInPandas(measure, "found double, words double, toxic int").toPandas()
    model.slope = fit_logistic(measured[["found", "words"]].to_numpy(), measured["toxic"].to_numpy(float))
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Intercept and slopes by Newton steps with a small ridge."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    w[:2] = -2, 1
    ridge = np.diag([0.01, 0.1, 1.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append ``toxicity`` (0 to 1, higher: likelier toxic) to ``doc_id`` of every row; null text counts as empty."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxicity": model.score(frame["text"].tolist())})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, toxicity double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose toxicity is below ``most``."""

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[model.score(frame["text"].tolist()) < most]

    return docs.mapInPandas(keep, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document after disguised words are restored."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
