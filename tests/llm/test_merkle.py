"""Hash-tree manifests against a plain tree in memory. All documents here are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from chainlens.llm import merkle

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, leaf string, pos int, grp string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def rows_of(sizes: dict[str | None, int]) -> list[tuple]:
    texts = [None, "", "Ärger 𝄞", "plain"]
    return [(1000 * j + i, s, "en" if i % 3 else None, i, texts[i % 4], "x", 1, "y") for j, (s, n) in enumerate(sizes.items()) for i in range(n)]


@pytest.mark.parametrize(
    "sizes", [{"a": 1}, {"a": 17}, {"a": 1, None: 1}, {None: 300, "": 1, "a": 16, "B": 33, "é": 2}, {f"host{i}": 1 for i in range(40)}]
)
def test_every_row_has_a_proof_of_the_root(spark, sizes):
    rows = rows_of(sizes)
    found = merkle.prove_rows(spark.createDataFrame(rows[::-1], SCHEMA), keep=("n_chars", "grp"))
    found = found.withColumn("folded", merkle.root_from(F.col("leaf"), F.col("path"))).collect()
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: tree([leaf(r) for r in rows if r[1] == s]) for s in names}
    root = tree([subroots[s] for s in names])
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.folded, r.n_chars, r.grp) for r in found} == {
        (r[0], leaf(r), subroots[r[1]], root, root, r[3], "y") for r in rows
    }
    assert len(found) == len(rows)


def test_repeated_rows_and_empty_tables(spark):
    row = (None, "a", None, None, "same", None, None, None)
    found = merkle.prove_rows(spark.createDataFrame([row] * 40, SCHEMA)).collect()
    assert len(found) == 40 and {r.root for r in found} == {tree([leaf(row)] * 40)}
    assert merkle.prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_changed_row_leads_elsewhere(spark):
    docs = spark.createDataFrame(rows_of({"a": 20, "b": 3}), SCHEMA).withColumn("copy", merkle.leaf_digest(text=F.upper("text")))
    found = merkle.prove_rows(docs, keep=("copy", "text"))
    wrong = found.where(merkle.root_from(F.col("copy"), F.col("path")) != F.col("root"))
    assert {r.text for r in wrong.collect()} == {"Ärger 𝄞", "plain"}
