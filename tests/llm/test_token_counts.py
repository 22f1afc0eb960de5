"""Token counts against the tokenizer itself. All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from chainlens.llm.jobs import tokenizer_file
from chainlens.llm.token_counts import COMMON, count_tokens

PARTS = ["It's", "don't.", "river,", "STONE", "Ärger!", "1234", "3.5%", "<|endoftext|>", "<|endoftext|>.", "a<|startoftext|>b", "é",
         "́", " ", "　", "…", "—,", "日本語。", "🙂!", "''", "'s", "x)\"?", "...", ".'s", "<|", "ǅ", " ", "\0"]


@pytest.mark.parametrize("common", [COMMON, 30, 1])
def test_counts_are_the_tokenizers_own(spark, common):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) + rng.choice([" ", " ", "\n", "\t ", "", "\r\n"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n", "word", "w" * 300_000, "one two. " * 50_000]
    rows = [(i if i % 7 else None, t, 5) for i, t in enumerate(texts)] + [(3, "again", 5)] * 2
    path = tokenizer_file("word_bpe_49k.json")
    # A column that is named like a result is ignored.
    got = count_tokens(spark.createDataFrame(rows, "doc_id int, text string, n_tokens int"), path, common).collect()
    encode = Tokenizer.from_file(path).encode
    want = [(i, len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_an_empty_table_has_no_counts(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_file("word_bpe_49k.json")).count() == 0
