"""Learned scores on held-out rows, vector links and chats against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import chat_format, similar_vectors, text_quality, toxicity
from ledgerloom.llm.common import read_table


def accuracy(scores, labels, column, remainder):
    rows = scores.join(labels, "doc_id").where(remainder).select("predicted", F.col(column).alias("y")).toPandas()
    return (rows["predicted"] == rows["y"]).mean()


def test_scores_hold_on_unseen_documents(spark, sf001, docs, no_docs):
    labels = read_table(spark, sf001, "labels")
    assert accuracy(toxicity.toxicity_scores(spark, sf001), labels, "toxic", "held_out") > 0.9
    assert accuracy(text_quality.quality_scores(spark, sf001), labels, "quality", "held_out") > 0.9
    # Without any label both still score every row, odd texts included.
    for part in (docs, no_docs):
        none = labels.limit(0)
        assert toxicity.score_toxicity(part, toxicity.fit_toxicity(part, none)).where(
            "toxicity BETWEEN 0 AND 1").count() == part.count()
        assert text_quality.score_quality(part, text_quality.fit_quality(part, none)).where(
            "quality BETWEEN 0 AND 1").count() == part.count()


def test_disguised_words_are_restored(spark):
    """Mild insults, disguised for the test."""
    text = "the idiot and the loser had a stupid idea about the moron " * 50
    counts = toxicity.letter_counts(spark.createDataFrame([(text,)], "text string")).toPandas()
    decoder = toxicity.Decoder.fit(counts)
    assert [decoder.restore(w) for w in ("1d10t", "loooser", "$tup!d", "m.o.r.o.n")] == ["idiot", "loser", "stupid", "moron"]


def test_disguised_words_count_in_whole_texts(spark):
    """Mild insults, disguised for the test."""
    text = "the idiot and the losers had a stupid idea about the moron " * 50
    decoder = toxicity.Decoder.fit(toxicity.letter_counts(spark.createDataFrame([(text,)], "text string")).toPandas())
    features = np.unique(toxicity.restored_features([b"idiot stupid moron losers"], decoder)[0])
    model = toxicity.ToxicityModel(decoder, features, np.ones(len(features)))
    for plain, disguised in (("moron", "m.o.r.o.n"), ("idiot", "i-d-i-o-t"), ("idiot", "(i*d*i*o*t)"), ("stupid", "$tupid"),
                             ("stupid", "s_t_u_p_i_d!"), ("idiot", "1diot"), ("moron", "m'o'r'o'n"), ("moron", "mo-ron"),
                             ("idiot", "!diot"), ("stupid", "$$tupid"), ("losers", "loser$"), ("idiot", "idi0t!!")):
        assert model.score([f"had a {disguised} idea"]) == model.score([f"had a {plain} idea"]) > model.score(["had a new idea"])
    assert model.score(["had a i d i o t idea"]) > model.score(["had a n e w e r idea"])


def plain_links(vectors: np.ndarray, least: float = 0.95) -> dict[int, tuple[int, int]]:
    """Number of links and smallest reachable row of every vector, by comparing all."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    group, before = np.arange(len(vectors)), None
    while before is None or (group != before).any():
        before, group = group, np.minimum(group, np.where(linked, group[None, :], len(vectors)).min(1))
    return {i: (int(linked[i].sum()), int(group[i])) for i in range(len(vectors))}


@pytest.mark.parametrize("block", [2_000, 40])
def test_vector_links_equal_brute_force(spark, block):
    luck = np.random.default_rng(1)
    centres = luck.normal(size=(60, 16))
    near = centres[luck.integers(0, 60, 300)] + luck.normal(0, 0.08, (300, 16))
    vectors = [*near.tolist(), near[0].tolist(), near[0].tolist(), None, [], [0.0] * 16, [float("nan")] * 16,
               [None] + [1.0] * 15, [1.0, 2.0]]
    rows = similar_vectors.link_vectors(
        spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), block_vectors=block)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows.collect()}
    assert got == plain_links(np.array(vectors[:302])) | {i: (0, i) for i in range(302, len(vectors))}


def test_no_vectors_and_a_repeated_id(spark):
    """The two vectors of id 1 share their links: one with 2, two with 3 and 4."""
    assert similar_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.01, 0.0]), (1, [0.0, 0.0, 1.0]), (3, [0.0, 0.01, 1.0]), (4, [0.0, 0.02, 1.0])]
    got = similar_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == [(1, 3, 1), (1, 3, 1), (2, 1, 1), (3, 2, 1), (4, 2, 1)]


def test_estimates_of_inner_products_are_unbiased():
    """Over many pairs at one angle the mean estimate is their cosine, and the bound holds for nearly all of them."""
    luck = np.random.default_rng(2)
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in luck.normal(size=(2, 2_000, 64)))
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.95 * a + (1 - 0.95 ** 2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    (one, f), (two, g) = similar_vectors.encode(a), similar_vectors.encode(b)
    estimate = (similar_vectors.restore(one, 64)[0] * similar_vectors.restore(two, 64)[1]).sum(1) / f[:, 0] / g[:, 1]
    assert abs(estimate.mean() - 0.95) < 0.003
    reach = [similar_vectors.may_reach(np.stack([one[i], two[i]]), np.stack([f[i], g[i]]), 64, 0.95)[0, 1] for i in range(2_000)]
    assert np.mean(reach) > 0.999


def test_pair_below_the_threshold_is_checked_but_not_linked(spark):
    pair = [(1, [1.0, 0.0, 0.0, 0.0]), (2, [0.949, (1 - 0.949 ** 2) ** 0.5, 0.0, 0.0])]
    rows = similar_vectors.link_vectors(spark.createDataFrame(pair, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["kept"]) for r in rows) == [(1, 0, True), (2, 0, True)]


def test_only_maximal_conversations_are_rendered(spark):
    """Made-up chat turns: snapshots of one conversation, a copy, a fork and odd rows."""
    a, b, c = ("user", "hello"), ("assistant", "hi"), ("user", None)
    chats = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [a, ("assistant", "no")], 6: [b], 7: [(None, "hello")]}
    rows = [(conv, turn, role, text, "x") for conv, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "lost", "x"))
    schema = "conv_id long, turn long, role string, text string, position string"
    out = chat_format.render_conversations(spark.createDataFrame(rows, schema)).orderBy("conv_id").collect()
    assert [(r["conv_id"], r["n_turns"]) for r in out] == [(3, 3), (5, 2), (6, 1), (7, 1)]
    assert out[0]["chat"] == "<|user|>\nhello\n<|assistant|>\nhi\n<|user|>\n\n"
    assert chat_format.render_conversations(spark.createDataFrame([], schema)).count() == 0
