"""Repeated lines across documents, found with two Bloom filters and confirmed exactly.

One scan sets two bit maps of fixed size: bits of line keys seen once, and bits
seen again. A key whose bits are all set in the second map may repeat; only such
lines are shuffled, as 128-bit digests, to count the documents that hold them.
The maps save shuffling, they never decide: when a corpus fills them, more
lines are suspected and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of each filter; both are merged in parts, and 8 MB of the second reach every executor.
FILTER_BITS = 1 << 26
_PART_BITS = 1 << 20
_SPACE = " \t\n\x0b\x0c\r"
_NO_ID = -(1 << 63)


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """For each line, the digest of its key (stripped, A-Z lower-cased), or None if the key is short."""
    keys = []
    for line in (text or "").split("\n"):
        key = line.strip(_SPACE)
        keys.append(xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower()) if len(key) >= min_chars else None)
    return keys


def _bits(keys: list[bytes]) -> np.ndarray:
    """Two bit places for every key."""
    return (np.frombuffer(b"".join(keys), np.uint64) % np.uint64(FILTER_BITS)).astype(np.int64).reshape(-1, 2)


def _seen(min_chars: int):
    """Packed parts of a task's two filters; parts without bits are left out."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(FILTER_BITS // 8, np.uint8), np.zeros(FILTER_BITS // 8, np.uint8)
        for pdf in batches:
            keys = [k for t in pdf["text"] for k in set(line_keys(t, min_chars)) if k]
            if not keys:
                continue
            places, count = np.unique(_bits(keys), return_counts=True)
            at, first = np.unique(places >> 3, return_index=True)
            bit = np.uint8(128) >> (places & 7).astype(np.uint8)
            new, repeated = (np.bitwise_or.reduceat(x, first) for x in (bit, np.where(count > 1, bit, np.uint8(0))))
            twice[at] |= (once[at] & new) | repeated
            once[at] |= new
        for part, (a, b) in enumerate(zip(once.reshape(-1, _PART_BITS // 8), twice.reshape(-1, _PART_BITS // 8), strict=True)):
            if a.any():
                yield pd.DataFrame({"part": [part], "once": [a.tobytes()], "twice": [b.tobytes()]})

    return rows


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merges equal parts: a bit is seen again if any task saw it again, or two tasks saw it."""
    held: dict[int, list[np.ndarray]] = {}
    for pdf in batches:
        for part, once, twice in pdf.itertuples(index=False):
            a, b = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
            if part in held:
                x, y = held[part]
                held[part] = [x | a, y | b | (x & a)]
            else:
                held[part] = [a, b]
    for part, (once, twice) in held.items():
        yield pd.DataFrame({"part": [part], "once": [once.tobytes()], "twice": [twice.tobytes()]})


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc, line): digests of the lines each document loses; doc is its doc_id, or the smallest bigint for null."""
    spark = docs.sparkSession
    source = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc"), "text")
    kind = "part int, once binary, twice binary"
    parts = source.select("text").mapInPandas(_seen(min_chars), kind).repartition("part").mapInPandas(_merged, kind)
    filled = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.select("part", "twice").collect():  # at most FILTER_BITS
        filled[row.part * _PART_BITS // 8 :][: _PART_BITS // 8] = np.frombuffer(row.twice, np.uint8)
    again = spark.sparkContext.broadcast(filled)

    def suspected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = again.value
        for pdf in batches:
            pairs = [(d, k) for d, t in zip(pdf["doc"], pdf["text"], strict=True) for k in set(line_keys(t, min_chars)) if k]
            if pairs:
                at = _bits([k for _, k in pairs])
                repeats = ((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)
                pairs = [p for p, r in zip(pairs, repeats, strict=True) if r]
            yield pd.DataFrame(pairs, columns=["doc", "line"]).astype({"doc": "int64"})

    held = source.mapInPandas(suspected, "doc bigint, line binary").distinct()
    counted = held.groupBy("line").agg(F.count("*").alias("n"), F.max("doc").alias("keeper")).filter(F.col("n") >= min_docs)
    return held.join(counted, "line").filter("doc <> keeper").select("doc", "line")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """`docs` with repeated lines removed from text, and two columns more: n_lines (before) and n_dropped.

    `docs` has doc_id (bigint) and text (string). Texts are split at line feeds;
    a line's key is the line without ASCII white space at its ends, A-Z
    lower-cased. All lines whose key has at least `min_chars` characters and is
    found in at least `min_docs` documents go, except in the document with the
    largest doc_id that holds it. The other lines stay as they were. A null text
    is treated as empty: one empty line. Null ids count together as one document, below
    all others; rows that repeat an id count once, and all keep or lose a line.
    Columns named n_lines or n_dropped are replaced. An empty table gives none.
    """
    lost = repeated_lines(docs, min_chars, min_docs).groupBy("doc").agg(F.collect_list("line").alias("lines"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc"))

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def rest(text: pd.Series, lines: pd.Series) -> pd.DataFrame:
        out = []
        for t, gone in zip(text, lines, strict=True):
            t = t or ""
            n = t.count("\n") + 1
            if gone is None:
                out.append((t, n, 0))
                continue
            gone = {bytes(x) for x in gone}
            kept = [x for x, k in zip(t.split("\n"), line_keys(t, min_chars), strict=True) if k not in gone]
            out.append(("\n".join(kept), n, n - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    done = rows.join(lost, "doc", "left").select("row", rest("row.text", "lines").alias("rest"))
    plain = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(
        *[F.col("rest.text") if c == "text" else F.col("row").getField(c).alias(c) for c in plain], "rest.n_lines", "rest.n_dropped"
    )
