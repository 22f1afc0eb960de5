"""The corpus jobs' own columns and the pipeline, against plain versions over whole tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from chainlens.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()


def test_known_secrets_of_every_document(spark, tables):
    root, docs = tables
    want = {}
    for doc, text in docs:
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        spans = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))
        want[doc] = (*[sum(k == kind for _, k, _ in found) for kind in range(3)], sha256(spans), spans)
    got = {r.doc_id: r for r in jobs.secrets(spark, root).collect()}
    assert {d: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for d, r in got.items()} == {d: w[:4] for d, w in want.items()}
    for doc, row in got.items():
        known = [s for s in row.spans.split(",") if s and not s.startswith("random")]
        assert ",".join(known) == want[doc][4] and len(row.spans.split(",")) - (not row.spans) == len(known) + row.n_random
    assert sum(w[0] for w in want.values()) > 0


def test_quality_counts_of_every_document(spark, tables):
    root, docs = tables
    want = {}
    for doc, text in docs:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want[doc] = (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed,
        )
    rows = jobs.document_quality(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == want
    assert not any(r.kept and r.base_failed for r in rows) and sum(r.kept for r in rows) > len(rows) / 2


def test_pipeline_keeps_good_documents_once_and_packs_them(spark, scratch):
    # Prose, a near copy, copies, a shared line and junk, all made up for the test.
    rng = np.random.default_rng(8)
    vocabulary = ["".join(rng.choice(list("abcdefghiklmnoprstuvw"), rng.integers(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(vocabulary, n))
    line = "\nThis notice of more than forty characters stands below many texts."
    texts = {i: prose(150) + (line if i < 12 else "") for i in range(40)}
    texts |= {100: texts[20], 101: texts[20] + " more", 102: "too short", 103: "buy this now today " * 50, 104: "", 105: None}
    rows = [(i, t, "en", f"source{i % 3}", len(t or ""), "extra") for i, t in texts.items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, part string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    # Columns named like results of the quality rules pass through unchanged.
    named = spark.read.parquet(f"{scratch}/documents.parquet").withColumnsRenamed({"part": "score", "lang": "kept"})
    good = corpus_pipeline.good_documents(spark, named, scratch)
    assert good.columns == named.columns and {(r.score, r.kept) for r in good.collect()} == {("extra", "en")}
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    assert sorted(set(packed["doc_id"])) == list(range(40)) and len(packed) == 40
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 4096
