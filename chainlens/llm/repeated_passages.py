"""Exact removal of byte strings that occurred earlier in the corpus, by sparse positions that their content chooses.

This is not a suffix array: no position is ranked among all others. Positions are told apart by
64-bit hashes of the bytes that follow them, first of a short prefix, then of longer strings, so equal strings
are found wherever they are. After each step only positions whose hash is shared stay:

1. Of every window of `length` bytes the position with the smallest hash of 32 bytes
   stands for it. Equal windows choose the same position, so one position in about
   35 is enough. Spark sorts these positions by it.
2. Sorting continues by the hash of the longer string that spans all windows
   which chose the position. All but the first of equal strings are repeats, and
   all their windows with them: they are past the threshold.
3. Where different long strings share a short one, at the edges of copied passages,
   their windows are compared one by one at the full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm import arrays
from chainlens.llm.tables import Workspace

PREFIX = 32
_PLACE_BITS = 24
_PIECE = 1 << 22  # longer texts are read in pieces that overlap by one window
_NO_ID = -(1 << 63)


def _runs(flat: arrays.Flat, length: int) -> tuple[np.ndarray, ...]:
    """(first window, last window, hash of the prefix, hash of the run) of windows that chose the same position."""
    ranks = flat.rolling(PREFIX)
    span = length - PREFIX + 1
    places = np.arange(len(ranks), dtype=np.uint64)
    low = (ranks >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | places
    width = 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if span > width:
        low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
    chosen = (low & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    inside = np.zeros(len(chosen) + 1, np.int8)
    fits = flat.ends - flat.starts >= length
    inside[flat.starts[fits]] += 1
    np.subtract.at(inside, flat.ends[fits] - length + 1, 1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    new = inside.copy()
    new[1:] &= (chosen[1:] != chosen[:-1]) | ~inside[:-1]
    stop = inside.copy()
    stop[:-1] &= (chosen[1:] != chosen[:-1]) | ~inside[1:]
    first, last = np.flatnonzero(new), np.flatnonzero(stop)
    return first, last, ranks[chosen[first]], flat.hashes(first, last + length)


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, arrays.Flat]]:
    """(text index, place in the text, flat bytes) of slices of texts; long texts come in pieces."""
    for a, b in arrays.slices([len(t) for t in texts]):
        if b - a == 1 and len(texts[a]) > _PIECE:
            for at in range(0, len(texts[a]) - length + 1, _PIECE - length + 1):
                yield np.array([a]), np.array([at]), arrays.Flat([texts[a][at : at + _PIECE]])
        else:
            yield np.arange(a, b), np.zeros(b - a, np.int64), arrays.Flat(texts[a:b])


def _in_order(pdf: pd.DataFrame) -> tuple[list[bytes], pd.DataFrame]:
    """Texts and their keys in corpus order."""
    pdf = pdf.sort_values(["doc", "tie"], kind="stable", ignore_index=True)
    return arrays.as_bytes(pdf["text"]), pdf


def _split(pdf: pd.DataFrame, text: np.ndarray, first: np.ndarray, last: np.ndarray, rank: np.ndarray, length: int):
    """Settles repeats within the batch: (merged spans of repeats, indexes that stay in the race).

    So at most one position of each rank leaves a batch, however often it occurs.
    """
    _, earliest, back = np.unique(rank, return_index=True, return_inverse=True)
    earliest = earliest[back]
    doc, tie = pdf["doc"].to_numpy()[text], pdf["tie"].to_numpy()[text]
    same = (doc[earliest] == doc) & (tie[earliest] == tie)
    repeat = np.where(same, first[earliest] < first, earliest < np.arange(len(rank)))
    t, a, b = text[repeat], first[repeat], last[repeat]
    new = np.ones(len(t), bool)
    new[1:] = (t[1:] != t[:-1]) | (a[1:] > b[:-1] + length)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(t))[: len(starts)] - 1
    spans = pd.DataFrame({"doc": doc[repeat][starts], "tie": tie[repeat][starts], "start": a[starts], "last": b[ends]})
    return spans, np.flatnonzero(~repeat)


_FIELDS = "doc bigint, tie int, start bigint, last bigint"


def _positions(length: int):
    """A row for each chosen position; repeats settled within the batch have no rank."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, pdf = _in_order(pdf)
            found = [[], [], [], [], []]
            for index, place, flat in _pieces(texts, length):
                if len(flat.bytes) <= length:
                    continue
                first, last, prefix, run = _runs(flat, length)
                at = np.searchsorted(flat.starts, first, side="right") - 1
                shift = place[at] - flat.starts[at]
                for out, x in zip(found, (index[at], first + shift, last + shift, prefix, run), strict=True):
                    out.append(x)
            if not found[0]:
                continue
            text, first, last, prefix, run = (np.concatenate(x) for x in found)
            spans, rest = _split(pdf, text, first, last, arrays.mix(prefix) + run, length)
            yield spans.assign(prefix=None, run=None)
            yield pd.DataFrame(
                {"doc": pdf["doc"].to_numpy()[text[rest]], "tie": pdf["tie"].to_numpy()[text[rest]], "start": first[rest],
                 "last": last[rest], "prefix": prefix[rest].view(np.int64), "run": run[rest].view(np.int64)}
            )

    return rows


def _windows(length: int):
    """A row for each window of the given runs, ranked at the full length."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, pdf = _in_order(pdf)
            found = [[], [], []]
            for i, (text, runs) in enumerate(zip(texts, pdf["runs"], strict=True)):
                flat = arrays.Flat([text])
                first = np.array([r["start"] for r in runs], np.int64)
                count = np.array([r["last"] for r in runs], np.int64) - first + 1
                at = np.sort(np.repeat(first, count) + arrays.ramp(count))
                for out, x in zip(found, (np.full(len(at), i), at, flat.hashes(at, at + length)), strict=True):
                    out.append(x)
            text, at, rank = (np.concatenate(x) for x in found)
            spans, rest = _split(pdf, text, at, at, rank, length)
            yield spans.assign(rank=None)
            yield pd.DataFrame(
                {"doc": pdf["doc"].to_numpy()[text[rest]], "tie": pdf["tie"].to_numpy()[text[rest]], "start": at[rest],
                 "last": at[rest], "rank": rank[rest].view(np.int64)}
            )

    return rows


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """For every row of `docs`: doc_id, n_bytes, n_removed, n_spans and kept (binary), the bytes that stay.

    `docs` has doc_id (bigint) and text (string; null is empty); other columns
    are ignored. A byte goes if any string of `length` bytes that covers it also
    starts earlier: in a document with a smaller doc_id, or earlier in the same
    one. Strings are judged on the input and never cross documents. n_spans
    counts the maximal removed runs. A null id comes before all others. Texts
    that share an id come in an arbitrary but fixed order; rows that repeat both
    id and text get equal results. An empty table gives none.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    source = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc"),
        F.hash("text").alias("tie"), "text",
    )
    positions = source.filter(F.octet_length("text") >= length).mapInPandas(
        _positions(length), f"{_FIELDS}, prefix bigint, run bigint"
    )
    # Settled spans have no prefix: salted, they spread over all partitions.
    key = F.coalesce("prefix", F.xxhash64("doc", "start"))
    ranked = positions.withColumn("key", key)
    by_prefix, by_run = Window.partitionBy("key"), Window.partitionBy("key", "run").orderBy("doc", "tie", "start")
    ranked = (
        ranked.withColumn("place", F.rank().over(by_run))
        .withColumn("mixed", F.min("run").over(by_prefix) < F.max("run").over(by_prefix))
        .filter("prefix is null or place > 1 or mixed")
        .select("doc", "tie", "start", "last", F.expr("prefix is null or place > 1").alias("repeat"))
    )
    ranked = work.write(ranked)
    edges = ranked.filter("not repeat").groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "last")).alias("runs"))
    windows = source.join(edges, ["doc", "tie"]).mapInPandas(_windows(length), f"{_FIELDS}, rank bigint")
    by_rank = Window.partitionBy(F.coalesce("rank", F.xxhash64("doc", "start"))).orderBy("doc", "tie", "start")
    late = windows.withColumn("place", F.rank().over(by_rank)).filter("rank is null or place > 1")
    spans = (
        ranked.filter("repeat").select("doc", "tie", "start", "last").union(late.select("doc", "tie", "start", "last"))
        .groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "last")).alias("spans"))
    )

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def rest(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for t, gone in zip(arrays.as_bytes(text), spans, strict=True):
            parts, at, n = [], 0, 0
            for start, last in sorted((s["start"], s["last"]) for s in gone) if gone is not None else ():
                if start > at or not n:
                    parts.append(t[at:start])
                    n += 1
                at = max(at, last + length)
            parts.append(t[at:])
            kept = b"".join(parts)
            out.append((len(t), len(t) - len(kept), n, kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    done = source.join(spans, ["doc", "tie"], "left").select("doc", rest("text", "spans").alias("rest"))
    return done.select(F.expr(f"nullif(doc, {_NO_ID})").alias("doc_id"), "rest.*")
