"""Packing of tokenised documents into sequences of a fixed length.

Best fit places the longest pieces first, each into the fullest sequence with
room. Unless that is provably the least, local search then empties sequences: from
the emptiest on, it moves one or two documents, or exchanges them for one, with any
other sequence that has room, always so that the sum of squared fills grows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.tables import Workspace, runs_of
from chainlens.llm.tokens import shared_encoder

# Pieces that one task packs together, as they follow each other in the input; only the last sequences of each such group can stay underfull.
GROUP = 1 << 16
# Pieces that the local search looks at together; it takes the best exchange of the first block that has any, and gives up after all blocks.
BLOCK = 1 << 11
_PIECE = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    + [("file", pa.string()), ("part", pa.int32()), ("at", pa.int64())]
)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the items in each bin, longest items first, each in the fullest bin with room."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins: list[list[int]] = []
    rooms = 0  # bit r: some bin has room for r
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = rooms >> sizes[i]
        if fitting:
            room = sizes[i] + (fitting & -fitting).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(i)
        if left := room - sizes[i]:
            free[left].append(at)
            rooms |= 1 << left
    return bins


def fewest_bins(sizes: list[int], capacity: int) -> int:
    """A number of bins that no packing can go below.

    Items over half the capacity need a bin each. For every least size, the smaller
    items from there on must fit beside those that leave room for them, or need more bins.
    """
    half, count = capacity // 2, np.bincount(sizes, minlength=capacity + 1)
    upto, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    least = np.arange(half + 1)
    room = (upto[capacity - least] - upto[half]) * capacity - (total[capacity - least] - total[half])
    small = total[half] - np.concatenate([[0], total[:half]])
    return int(upto[-1] - upto[half] + max(0, np.max(-((room - small) // capacity))))


def _amounts(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """For each number up to twice the capacity, the largest size of one or two of the items that is not above it."""
    size, count = np.unique(sizes, return_counts=True)
    pairs = size[:, None] + np.where(np.eye(len(size), dtype=bool) & (count < 2), 0, size)
    reach = np.zeros(2 * capacity + 1, np.int64)
    reach[size] = size
    reach[pairs] = pairs
    return np.maximum.accumulate(reach)


def _chosen(items: list[int], amount: int, sizes: list[int]) -> list[int]:
    """One or two of the items that add up to `amount`."""
    seen: dict[int, int] = {}
    for i in items:
        if sizes[i] == amount:
            return [i]
        if (j := seen.get(amount - sizes[i])) is not None:
            return [i, j]
        seen[sizes[i]] = i
    raise ValueError(f"no items of size {amount}")


def improve(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Empties bins by local search until no exchange between any two bins helps or no fewer bins are possible."""
    bins, size, fewest = [list(b) for b in bins], np.array(sizes, np.int64), fewest_bins(sizes, capacity)
    used = len(bins)
    if used <= fewest:
        return bins
    fill = np.array([sum(sizes[i] for i in b) for b in bins])
    bin_of = np.empty(len(sizes), np.int64)
    for b, items in enumerate(bins):
        bin_of[items] = b
    at, helped = 0, True
    while helped and used > fewest:
        helped, hopeless = False, set()
        for donor in np.argsort(fill, kind="stable"):
            while 0 < fill[donor] < capacity and used > fewest:
                like = tuple(sorted(sizes[i] for i in bins[donor]))
                if like in hopeless:
                    break
                reach = _amounts(size[bins[donor]], capacity)
                for start in (*range(at, len(size), BLOCK), *range(0, at, BLOCK)):
                    back, owner = size[start : start + BLOCK], bin_of[start : start + BLOCK]
                    room = capacity - fill[owner]
                    gain = np.maximum(reach[room], reach[room + back] - back)
                    gain[(fill[owner] < fill[donor]) | (owner == donor)] = 0
                    best = int(np.argmax(gain))
                    if gain[best] > 0:
                        break
                else:
                    hopeless.add(like)
                    break
                at, other, most = start, int(owner[best]), int(gain[best])
                take = [] if reach[room[best]] == most else [start + best]
                give = _chosen(bins[donor], most + sum(sizes[i] for i in take), sizes)
                bins[donor] = [i for i in bins[donor] if i not in give] + take
                bins[other] = [i for i in bins[other] if i not in take] + give
                bin_of[give], bin_of[take] = other, donor
                fill[donor] -= most
                fill[other] += most
                used -= not bins[donor]
                helped, hopeless = True, set()
    return [b for b in bins if b]


def _pieces(tokenizer: str, capacity: int, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer, "<u4", False), np.array([end_id], "<u4").tobytes()
        count = 0
        for batch in batches:
            out = []
            others = [batch.column(c).to_pylist() for c in ("doc_id", "file", "part")]
            for doc, file, part_id, ids in zip(*others, encoder.encode_column(batch.column("text")), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), file, part_id, count))
                    count += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _PIECE.types, strict=True)], schema=_PIECE)

    return rows


def _placed(capacity: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs_of(batches, ["group"]):
            sizes = group["length"].tolist()
            # Back in the order of the input: a sequence stands where its longest piece does.
            bins = [sorted(b) for b in improve(best_fit(sizes, capacity), sizes, capacity)]
            bins.sort(key=lambda b: max(b, key=sizes.__getitem__))
            order = [i for b in bins for i in b]
            number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
            ends = np.cumsum([sizes[i] for i in order])
            starts = ends - np.array(sizes)[order]
            first = np.concatenate([[0], np.flatnonzero(np.diff(number)) + 1])
            offset = starts - np.repeat(starts[first], [len(b) for b in bins])
            out = group.iloc[order].drop(columns=["group", "number"])
            yield out.assign(sequence_id=(int(group["group"].iloc[0]) << 32) + number, offset=offset)

    return rows


def _file_name(docs: DataFrame) -> Column:
    """The file that a row of `docs` comes from; empty if it comes from none, or from a join."""
    try:
        docs.select(F.input_file_name())
    except AnalysisException:  # Spark names no file for rows made of several
        return F.lit("")
    return F.input_file_name()


def _numbered(pieces: DataFrame) -> DataFrame:
    """`pieces` with their number in the order of file names, then of rows, instead of file, part and at.

    One row for each file and task that read it passes through the driver.
    """
    runs = pieces.groupBy("file", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).collect()
    runs.sort(key=lambda r: (r.file, r.part))
    before = accumulate((r.n for r in runs), initial=0)
    shifts = [(r.file, r.part, b - r.first) for r, b in zip(runs, before, strict=False)]
    table = pieces.sparkSession.createDataFrame(shifts, "file string, part int, shift bigint")
    return pieces.join(F.broadcast(table), ["file", "part"]).withColumn("number", F.col("at") + F.col("shift")).drop("file", "part", "at", "shift")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Where each document's ids go: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    `docs` has doc_id (bigint) and text (string; null is empty); other columns
    are ignored. A document is its ids by the tokenizer file and `end_id`; only
    one with more than `capacity` ids is cut, into pieces of `capacity` and a
    last one that may be shorter. Every piece lies whole in one sequence, without
    gaps from offset 0. ids_crc32 is the checksum of its little-endian unsigned
    32-bit ids. Null ids and repeated rows are packed like others. An empty table
    gives none.

    Each GROUP pieces that follow each other in the input (by file name, then row) are packed
    apart: sequences stay full but for the last few of each group. Sequences are
    numbered in the order of the input, by their longest pieces, and hold their pieces in
    that order, so a mix of sources that the input keeps throughout holds in the sequences too.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.write(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), "text", _file_name(docs).alias("file"), F.spark_partition_id().alias("part")
        ).mapInArrow(
            _pieces(tokenizer, capacity, end_id),
            "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, file string, part int, at bigint",
        )
    )
    dealt = _numbered(pieces).withColumn("group", F.expr(f"number div {GROUP}"))
    return dealt.repartition("group").sortWithinPartitions("group", "number").mapInPandas(
        _placed(capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    )
