"""Token ids of texts: the tokenizer's own, with little work for words seen before."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chainlens.llm import tokens
from chainlens.llm.jobs import tokenizer_file

# Made up for the test: parts that tokenizers treat in special ways, next to each other in any order.
PARTS = [
    "word", "The", "ERWH", "É", "ñ", "J", "̌", "̱", "̸", " ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x1c", "\x00", "\x85",
    " ", "　", "​", ".", ",", "!!", "'", "'s", "'S", "…", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", " |", "23", "½", "中文", "ΑΣ", "İ",
    "K", "×", "$$$", "=", "😀",
]
KINDS = [("word_bpe_49k.json", "<u4", False), ("byte_bpe_50k.json", "<u2", True)]


@pytest.mark.parametrize(("name", "dtype", "spaces"), KINDS)
def test_ids_are_the_tokenizers_own(monkeypatch, name, dtype, spaces):
    monkeypatch.setattr(tokens, "REMEMBERED", 100_000)
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(20_000)]
    encoder = tokens.Encoder(tokenizer_file(name), dtype, spaces)
    want = [e.ids for e in Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)]
    got = [ids for at in range(0, len(texts), 1_000) for ids in encoder.encode(texts[at : at + 1_000])]
    assert [np.frombuffer(ids, dtype).tolist() for ids in got] == want
    assert encoder.encode([None, ""]) == [b"", b""] and encoder.encode([]) == []


class _Counting:
    """A tokenizer that counts the characters it is given."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.seen = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.seen += sum(map(len, texts))
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize(("name", "dtype", "spaces", "again"), [
    (*KINDS[0], " RIVER Stone,\nbridge.\nStone bridge, river"),
    (*KINDS[1], " stone, river.\n bridge, stone bridge. river"),
])
def test_known_words_need_no_tokenizer(name, dtype, spaces, again):
    encoder = tokens.Encoder(tokenizer_file(name), dtype, spaces)
    encoder._tokenizer = counting = _Counting(encoder._tokenizer)
    encoder.encode([" river stone bridge, river.\n river"])
    before = counting.seen
    encoder.encode([again])
    assert before and counting.seen == before


def test_words_met_again_stay_known_while_others_pass(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50_000)
    encoder = tokens.Encoder(tokenizer_file(KINDS[0][0]), *KINDS[0][1:])
    encoder._tokenizer = counting = _Counting(encoder._tokenizer)
    for i in range(200):
        encoder.encode([" river stone bridge"])
        encoder.encode([" ".join(f"n{i}x{j}" for j in range(20))])
        before = counting.seen
        encoder.encode([" river stone bridge"])
        assert counting.seen == before
    assert len(encoder._known) + len(encoder._older) < 500


def test_memory_does_not_grow_with_the_column():
    encoder = tokens.Encoder(tokenizer_file(KINDS[0][0]), *KINDS[0][1:])
    column = pa.array(["river stone bridge, " * 500] * 3_000)
    tracemalloc.start()
    try:
        total = sum(map(len, encoder.encode_column(column)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == 3_000 * 500 * 4 * 4
    assert peak < 60_000_000
