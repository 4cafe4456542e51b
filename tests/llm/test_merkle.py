"""The Merkle manifest against a plain recursive version."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode("utf-8", "surrogatepass")).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree and the siblings of each leaf, level by level."""
    nodes, proofs, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for leaf, place in enumerate(at):
            run = runs[place // 16]
            proofs[leaf] += run[:place % 16] + run[place % 16 + 1:]
            at[leaf] = place // 16
        nodes = [digest(*run) for run in runs]
    return nodes[0], proofs


def plain_manifest(records: list[tuple]) -> dict:
    """(source, doc_id, leaf) to (subroot, root, digest of the proof)."""
    sources = sorted({s for s, _, _ in records}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((d is not None, d or 0, leaf) for t, d, leaf in records if t == s) for s in sources}
    built = {s: plain_tree([leaf for *_, leaf in rows]) for s, rows in trees.items()}
    root, above = plain_tree([built[s][0] for s in sources])
    return {(s, row[1] if row[0] else None, row[2]): (built[s][0], root, digest(*built[s][1][i], *above[n]))
            for n, s in enumerate(sources) for i, row in enumerate(trees[s])}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 1, "é": 1}, {"a": 5000, None: 17, "b": 1, "é": 256, "z": 16},
                                   {f"s{i}": 2 for i in range(40)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    records = [(s, None if i == 3 else i * 7, digest(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(records)], "source string, doc_id long, leaf string, text int")
    out = merkle.prove_records(df.repartition(4))
    assert out.columns == [*df.columns, "subroot", "root", "proof"]
    folded = merkle.fold_proof(F.col("leaf"), F.col("proof"))
    rows = out.select("source", "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("p"),
                      folded.alias("folded")).collect()
    got = {(r.source, r.doc_id, r.leaf): (r.subroot, r.root, r.p) for r in rows}
    assert len(rows) == len(records) and got == plain_manifest(records)
    assert all(r.folded == r.root for r in rows)


def test_documents_of_any_kind_have_a_leaf(docs, corpus):
    leaves = {r.doc_id: r.leaf for r in docs.select("doc_id", merkle.record_digest(merkle.RECORD).alias("leaf")).collect()}
    for doc_id, text, lang, source, n_chars, *_ in corpus:
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
        assert leaves[doc_id] == digest(*parts)


def test_repeated_and_missing_records(spark):
    twice = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), (None, None, "y")], "source string, doc_id long, leaf string")
    rows = merkle.prove_records(twice).collect()
    assert len(rows) == 3 and len({r.root for r in rows}) == 1
    assert merkle.prove_records(twice.limit(0)).collect() == []
