"""Token counts of whole texts, without making their ids.

A tokenizer that drops white space never joins tokens across it, so the count of a
text is the sum over its pre-tokens: its words, less the signs that end them. Each
different pre-token of the corpus is tokenised once. Common ones, of which there can
only be few, are looked up beside the texts; each document's frequencies of the
others are joined to their counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.arrays import Flat, slices
from chainlens.llm.tables import Workspace

# A pre-token is common when it makes up at least one in so many of the corpus, so there are no more common ones.
COMMON = 1 << 20
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8)] = True
_IS_SIGN = np.zeros(256, bool)
_IS_SIGN[np.frombuffer(b'.,;:!?)"', np.uint8)] = True


class _PreTokens:
    """Pre-tokens of some texts: their place, their text's index and their 64-bit hash."""

    def __init__(self, texts: list[bytes]):
        self.flat = Flat(texts)
        start, end, owner = self.flat.words()
        data = self.flat.bytes
        body = np.maximum.accumulate(np.where(_IS_SIGN[data], -1, np.arange(len(data))))[end - 1] + 1
        # Signs after a letter are a pre-token of their own: no tokenizer rule reaches from a letter over a final sign.
        cut = (body > start) & (body < end) & _IS_LETTER[data[body - 1]]
        self.start = np.concatenate([start, body[cut]])
        self.end = np.concatenate([np.where(cut, body, end), end[cut]])
        self.owner = np.concatenate([owner, owner[cut]])
        self.hash = self.flat.hashes(self.start, self.end)

    def strings(self, which: np.ndarray) -> list[bytes]:
        data = self.flat.bytes.tobytes()
        return [data[a:b] for a, b in zip(self.start[which].tolist(), self.end[which].tolist(), strict=True)]


def _in_slices(column: pa.Array) -> Iterator[tuple[int, _PreTokens]]:
    """Pre-tokens of the texts of a column, by slices, with the index of the slice's first text."""
    sizes = [len(t) if (t := v.as_py()) else 0 for v in column]
    for a, b in slices(sizes):
        yield a, _PreTokens([t or b"" for t in column[a:b].to_pylist()])


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, uses) of each batch's pre-tokens."""
    for batch in batches:
        hashes, uses, words = [], [], []
        for _, found in _in_slices(batch.column(0)):
            values, first, times = np.unique(found.hash, return_index=True, return_counts=True)
            hashes.append(values)
            uses.append(times)
            words += found.strings(first)
        if words:
            values, first, at = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            total = np.bincount(at, np.concatenate(uses), len(values)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in first], pa.binary()), pa.array(total)], ["word", "uses"])


def _piece_counter(tokenizer: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(tokenizer)
        model.no_truncation()
        model.no_padding()
        for batch in batches:
            words = batch.column(0).to_pylist()
            flat = Flat(words)
            pieces = [len(e.ids) for e in model.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
            hashes = flat.hashes(flat.starts, flat.ends).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes), pa.array(pieces, pa.int64())], ["word", "uses", "hash", "pieces"])

    return count


def _frequencies(common):
    """Per document, the tokens of its common pre-tokens, and its other pre-tokens with their frequencies."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pieces = common.value
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for a, found in _in_slices(texts):
                n = len(found.flat.starts)
                values, first, at = np.unique(found.hash, return_index=True, return_inverse=True)
                place = np.minimum(np.searchsorted(known, values), len(known) - 1)
                have = known[place] == values if len(known) else np.zeros(len(values), bool)
                counts = np.where(have, pieces[place], 0) if len(known) else np.zeros(len(values))
                sums = np.bincount(found.owner, counts[at], n).astype(np.int64)
                rare = ~have[at]
                pairs, times = np.unique(found.owner[rare] * len(values) + at[rare], return_counts=True)
                owner, word = np.divmod(pairs, max(len(values), 1))
                offsets = pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32))
                words = pa.array(found.strings(first[word]), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        ids[a : a + n],
                        pa.array((found.flat.ends - found.flat.starts).astype(np.int64)),
                        pa.array(sums),
                        pa.ListArray.from_arrays(offsets, words),
                        pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64))),
                    ],
                    ["doc_id", "n_bytes", "common_tokens", "words", "times"],
                )

    return count


def count_tokens(docs: DataFrame, tokenizer: str, common: int = COMMON) -> DataFrame:
    """Tokens of each row's whole text: doc_id, n_bytes, n_tokens.

    `tokenizer` is a file of the tokenizers library whose vocabulary drops white
    space; no special tokens are added, and special strings in a text count as the library
    reads them. Null, empty and blank texts have no tokens; repeated rows and ids, and rows
    without an id, each give their own row. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "token-counts")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    words = texts.select("text").mapInArrow(_distinct, "word binary, uses bigint").groupBy("word").agg(F.sum("uses").alias("uses"))
    pieces = work.write(words.mapInArrow(_piece_counter(tokenizer), "word binary, uses bigint, hash bigint, pieces bigint"))
    least = (pieces.agg(F.sum("uses")).first()[0] or 0) / common
    # No more than `common` rows, since each makes up that share of the corpus.
    top = pieces.where(F.col("uses") >= least).select("hash", "pieces").toArrow()
    hashes = top["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast((hashes[order], top["pieces"].to_numpy()[order]))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, common_tokens bigint, words array<binary>, times array<bigint>"
    counted = work.write(texts.mapInArrow(_frequencies(shared), schema).withColumn("row", F.monotonically_increasing_id()))
    rare = counted.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), "w.times")
    sums = rare.join(pieces.select("word", "pieces"), "word").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rare_tokens"))
    tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return counted.join(sums, "row", "left").select("doc_id", "n_bytes", tokens.alias("n_tokens"))
