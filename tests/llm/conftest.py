"""Small made-up corpora for the operator tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, tokens string, spans int"


def words(seed: int, count: int) -> str:
    """Invented words, the same for equal seeds."""
    luck = random.Random(seed)
    return " ".join("".join(luck.choices("abcdefghiklmnoprstu", k=luck.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Null and empty texts, blanks only, short and long texts, exact and near copies, shared passages."""
    base, shared = words(1, 120), words(2, 30)
    texts = [None, "", " \t\n ", "one", "one two three", "ONE two three", base, base, base + " new end", words(3, 80),
             f"{words(4, 40)} {shared} {words(5, 10)}", f"{words(6, 15)}\n{shared}  {words(7, 25)}", words(8, 6000),
             "a " * 60, "x" * 5000, "Größe naïve 日本語   ende 😀 " * 5, base.upper()]
    return [(i * 3 + 1, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "clash", i)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
