"""Lexical retrieval packing: fill fixed token windows with documents that share rare terms.

Documents are first put in order of two minwise words, so that those with much
in common lie together wherever they came from.  That order is cut into shards
of consecutive documents.  Each shard gets a BM25 inverted index over its token ids.  The first unused document seeds a
window, the index returns unused neighbours by score, and they fill the window
greedily; the last one is cut where the window ends and its rest stays
available.  A shard needs no other shard, so texts are shuffled once, and a lost
task is simply run again.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import hash_words, mix, read_table, text_slices

WINDOW = 2048
SHARD_TOKENS = 1_500_000
END_ID = 1
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, seed_doc_id long")


# How the byte-level vocabulary splits text before it merges bytes.  The last two parts leave the final blank of
# several to the next word; text whose blanks all stand alone needs no look-ahead, which makes the search faster.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
ANY_BLANKS = WORDS + r"|\s+(?!\S)|\s+"
LONE_BLANKS = WORDS + r"|\s"
NEIGHBOURING_BLANKS = re.compile(r"\s\s")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextTokenizer:
    """Token ids of whole texts.

    ``tiktoken`` makes the vocabulary's merges several times faster than
    ``tokenizers``, which only takes the texts that hold a special token's string.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)
        vocabulary = self.encoder.get_vocab(with_added_tokens=False)
        self.special = [t.content for t in self.encoder.get_added_tokens_decoder().values()]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self.any_blanks, self.lone_blanks = (
            Encoding("text", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for pattern in (ANY_BLANKS, LONE_BLANKS))

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.encoder.encode(text, add_special_tokens=False).ids, "<u4")
        merges = self.any_blanks if NEIGHBOURING_BLANKS.search(text) else self.lone_blanks
        return merges.encode_to_numpy(text, disallowed_special=())


@functools.cache
def load_tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of ``path``, built once in each worker process."""
    return TextTokenizer(path)


class Shard:
    """BM25 index over the loose pieces of one shard, and the windows filled from it."""

    def __init__(self, pieces: list[tuple[int, int, int, np.ndarray]]):
        self.pieces = pieces  # document, its token count, start in it, ids
        self.unused = np.ones(len(pieces), bool)
        terms, owners, counts = [], [], []
        for i, (_, _, _, ids) in enumerate(pieces):
            term, count = np.unique(ids, return_counts=True)
            terms.append(term)
            counts.append(count)
            owners.append(np.full(len(term), i, np.int32))
        term = np.concatenate(terms).astype(np.int64)
        owner, count = np.concatenate(owners), np.concatenate(counts)
        size = np.array([len(p[3]) for p in pieces], float)
        order = np.argsort(term, kind="stable")
        self.first = np.searchsorted(term[order], np.arange(term.max() + 2))
        self.frequency = frequency = np.diff(self.first)
        self.idf = np.log1p((len(pieces) - frequency + 0.5) / (frequency + 0.5))
        saturated = count * 2.2 / (count + 1.2 * (0.25 + 0.75 * size[owner] / size.mean()))
        self.owner, self.weight = owner[order], (saturated * self.idf[term])[order].astype(np.float32)
        self.terms = terms
        # Terms of more than an eighth of the pieces have a row of weights each, which adds up faster than a list.
        common = np.flatnonzero(frequency > len(pieces) / 8)
        self.row = np.full(len(frequency), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(pieces)), np.float32)
        for row, t in enumerate(common.tolist()):
            run = slice(self.first[t], self.first[t + 1])
            self.rows[row, self.owner[run]] = self.weight[run]

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused pieces that share any term with the seed, best first."""
        terms = self.terms[seed]
        shared = terms[self.frequency[terms] > 1]
        if not len(shared):
            return np.empty(0, np.int64)
        row = self.row[shared]
        score = self.rows[row[row >= 0]].sum(0)
        runs = [slice(self.first[t], self.first[t + 1]) for t in shared[row < 0]]
        if runs:
            owner = np.concatenate([self.owner[r] for r in runs])
            score = score + np.bincount(owner, np.concatenate([self.weight[r] for r in runs]), len(self.pieces))
        found = np.flatnonzero((score > 0) & self.unused)
        return found[np.argsort(-score[found], kind="stable")]


def fill_windows(pieces: list, window: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Full windows as lists of (document, tokens, start, ids), and what is left for the next shard."""
    if not pieces:
        return [], []
    shard, windows, seed = Shard(pieces), [], 0
    held: list[tuple] = []  # the rest of a neighbour that was cut opens the next window
    while True:
        filled, room = list(held), window - sum(len(p[3]) for p in held)
        held = []
        while seed < len(pieces) and not shard.unused[seed]:
            seed += 1
        if seed == len(pieces):
            return windows, filled
        shard.unused[seed] = False
        found, at, nxt = None, 0, seed
        while True:
            doc, tokens, start, ids = pieces[nxt]
            filled.append((doc, tokens, start, ids[:room]))
            if len(ids) >= room:
                if len(ids) > room:
                    held = [(doc, tokens, start + room, ids[room:])]
                break
            room -= len(ids)
            if found is None:
                found = shard.neighbours(seed)
            if at < len(found):
                nxt, at = int(found[at]), at + 1
            else:  # nothing more in common: the next unused document continues
                while seed < len(pieces) and not shard.unused[seed]:
                    seed += 1
                if seed == len(pieces):
                    return windows, filled
                nxt, found, at = seed, None, 0
            shard.unused[nxt] = False
        windows.append(filled)


def minwise_words(texts: pd.Series) -> pd.DataFrame:
    """The words with the smallest hash under two hashings; texts that share many words often share these."""
    keys = []
    for _, part in text_slices(texts.tolist()):
        words, first = hash_words(part)
        least = np.full((len(part), 2), np.iinfo(np.int64).max)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            for i, values in enumerate((mix(words), mix(~words))):
                least[filled, i] = np.minimum.reduceat(values, first[filled]).view(np.int64)
        keys.append(least)
    return pd.DataFrame(np.concatenate(keys or [np.empty((0, 2), np.int64)]), columns=["one", "two"])


def related_together(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in ranges of similar documents.

    The id comes last in the order, so a word or text that very many documents share spreads over several ranges.
    """
    order = ["words.one", "words.two", "doc_id"]
    words = F.pandas_udf(minwise_words, "one long, two long")
    return (docs.select("doc_id", "text").withColumn("words", words("text"))
            .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW,
                   shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``window`` tokens.

    A document is its token ids and the end id 1; a null or empty text is the
    end id alone.  Documents may be cut, and each token lies in exactly one
    piece.  Whole windows of a long document stay sequences of their own, the
    rest is packed by retrieval.  What remains at the end of a partition is cut
    into sequences whose lengths are powers of two, which need no padding.
    Repeated rows are packed as often as they occur.  ``seed_doc_id`` names the
    first document of the piece's sequence.  Other input columns are ignored.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def emit(parts: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc, tokens, start, ids in parts:
                rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), tokens, sequence, offset, parts[0][0]))
                offset += len(ids)
            sequence += 1

        def flush() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            rows.clear()
            return out

        loose: list[tuple] = []
        held = 0
        for frame in frames:
            for doc, text in zip(frame["doc_id"].tolist(), frame["text"]):
                ids = np.append(tokenizer.encode(text if isinstance(text, str) else ""), np.uint32(END_ID))
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    emit([(doc, len(ids), start, ids[start:start + window])])
                if whole < len(ids):
                    loose.append((doc, len(ids), whole, ids[whole:]))
                    held += len(ids) - whole
                if held >= shard_tokens:
                    windows, loose = fill_windows(loose, window)
                    for parts in windows:
                        emit(parts)
                    held = sum(len(p[3]) for p in loose)
                    yield flush()
        windows, loose = fill_windows(loose, window)
        for parts in windows:
            emit(parts)
        for parts in power_of_two_parts(loose):
            emit(parts)
        yield flush()

    return related_together(docs).mapInPandas(run, PIECES)


def power_of_two_parts(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """Cut the last, unfilled window into sequences whose lengths are powers of two."""
    left = sum(len(p[3]) for p in pieces)
    pieces = list(pieces)
    while left:
        room, parts = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            doc, tokens, start, ids = pieces.pop(0)
            parts.append((doc, tokens, start, ids[:room]))
            if len(ids) > room:
                pieces.insert(0, (doc, tokens, start + room, ids[room:]))
            room -= min(room, len(ids))
        yield parts


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into 2,048-token sequences with lexically close neighbours."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
