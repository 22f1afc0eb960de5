"""Token ids of a corpus in binary files, with constant-time access by document key.

A dataset folder holds:

* `ids/`: shards in ascending doc_id order. A shard is a run of records: doc_id
  (int64), number of ids (uint32), the ids (little-endian uint16 or uint32), and
  the end id, which closes every document.
* `index/`: one row for each block of keys with a minimal perfect hash. It maps
  every key of the block to its own slot, where a fingerprint of the key and the
  place of its ids are stored; keys that were never written fail the fingerprint.

Spark's text writer writes the shards (with the end id as line separator), so a
lost task leaves no part of a file behind.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.llm import arrays
from chainlens.llm.tables import Workspace, runs_of
from chainlens.llm.tokens import shared_encoder

DOCUMENTS_PER_SHARD = 20_000
KEYS_PER_BLOCK = 50_000
_HEAD, _HEAD_BYTES = "<qI", 12
_NO_ID = -(1 << 63)
_PLACE = "shard string, at bigint, n_tokens bigint, start bigint"


def _open(uri: str):
    """A shard opened for reads at any place."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))
    return system.open_input_file(path)


def _records(tokenizer: str, dtype: str):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, width = shared_encoder(tokenizer, dtype, True), np.dtype(dtype).itemsize
        for pdf in batches:
            ids = encoder.encode(pdf["text"].tolist())
            yield pd.DataFrame({"record": [struct.pack(_HEAD, d, len(x) // width) + x for d, x in zip(pdf["doc"], ids, strict=True)]})

    return rows


def _places(width: int):
    """Where each document's ids are in its shard, from the records' heads."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                with _open(path) as file:
                    data = file.read()
                part, number = map(int, re.search(r"part-(\d+)-.*-c(\d+)", path).groups())
                at, before, out = 0, 0, []
                while at < len(data):
                    doc, n = struct.unpack_from(_HEAD, data, at)
                    at += _HEAD_BYTES
                    out.append((path, part, number, doc, at, n + 1, before))
                    at += (n + 1) * width
                    before += n + 1
                yield pd.DataFrame(out, columns=["shard", "part", "number", "doc", "at", "n_tokens", "start"])

    return rows


def _key(doc: np.ndarray, copy: np.ndarray) -> np.ndarray:
    return arrays.mix(arrays.mix(doc.astype(np.int64).view(np.uint64)) + copy.astype(np.uint64))


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash: each marks the places that exactly one of the remaining keys takes."""
    levels = []
    while len(keys):
        size = max(8, 2 * len(keys))
        place = (arrays.mix(keys + np.uint64(len(levels) + 1)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[place]]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's slot, 0 to the number of keys - 1; -1 for a key that takes no marked place."""
    out, before = np.full(len(keys), -1, np.int64), 0
    for i, alone in enumerate(levels):
        place = (arrays.mix(keys + np.uint64(i + 1)) % np.uint64(len(alone))).astype(np.int64)
        hit = (out < 0) & alone[place]
        rank = np.cumsum(alone)
        out[hit] = before + rank[place[hit]] - 1
        before += int(rank[-1])
    return out


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (arrays.mix(keys ^ np.uint64(0x5DEECE66D)) >> np.uint64(32)).astype(np.uint32)


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for group in runs_of(batches, ["block"]):
        keys = _key(group["doc"].to_numpy(), group["copy"].to_numpy())
        levels = perfect_hash(keys)
        order = np.argsort(slots(levels, keys))
        names, shard = np.unique(group["shard"].to_numpy(str), return_inverse=True)
        column = lambda x, kind: np.asarray(x)[order].astype(kind).tobytes()
        yield pd.DataFrame(
            {
                "block": [group["block"].iloc[0]],
                "levels": [[np.packbits(x).tobytes() for x in levels]],
                "sizes": [[len(x) for x in levels]],
                "shards": [list(names)],
                "fingerprint": [column(_fingerprint(keys), "<u4")],
                "shard": [column(shard, "<i4")],
                "at": [column(group["at"], "<i8")],
                "n_tokens": [column(group["n_tokens"], "<i8")],
                "start": [column(group["start"], "<i8")],
            }
        )


_INDEX = (
    "block bigint, levels array<binary>, sizes array<bigint>, shards array<string>, "
    "fingerprint binary, shard binary, at binary, n_tokens binary, start binary"
)


def _copies(df: DataFrame, *order: str) -> DataFrame:
    """Numbers the rows of a repeated doc_id, so that every key is different."""
    return df.withColumn("copy", F.row_number().over(Window.partitionBy("doc").orderBy(*order)))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, dtype: str = "<u2") -> None:
    """Writes the ids of every text of `docs` (doc_id bigint, text string; null is empty) as a dataset in `folder`.

    `folder` must be new, and reachable from every executor. `tokenizer` is the
    file of a byte-level vocabulary whose ids fit `dtype`. The end id is 0. A null doc_id is kept
    and comes first. A doc_id that repeats has a record for each row. An empty
    table gives a dataset without records.
    """
    spark, width = docs.sparkSession, np.dtype(dtype).itemsize
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc"), "text")
    by = ["doc", F.xxhash64("text")]
    records = rows.repartitionByRange(*by).sortWithinPartitions(*by).mapInPandas(_records(tokenizer, dtype), "record binary")
    (
        records.select(F.col("record").cast("string"))
        .write.option("lineSep", "\0" * width).option("maxRecordsPerFile", DOCUMENTS_PER_SHARD).text(f"{folder}/ids")
    )
    shards = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/ids").filter("length > 0").select("path")
    work = Workspace(spark, "token-files")
    places = work.write(
        shards.mapInPandas(_places(width), "shard string, part int, number int, doc bigint, at bigint, n_tokens bigint, start bigint")
    )
    totals = places.groupBy("shard", "part", "number").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    before = totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    keyed = _copies(places.join(before, "shard").withColumn("start", F.col("start") + F.col("before")), "start")
    blocks = -(-places.count() // KEYS_PER_BLOCK) or 1
    keyed = keyed.withColumn("block", F.pmod(F.xxhash64("doc", "copy"), F.lit(blocks)))
    index = keyed.select("block", "doc", "copy", "shard", "at", "n_tokens", "start").repartition("block").sortWithinPartitions("block")
    index.mapInPandas(_index, _INDEX).withColumn("blocks", F.lit(blocks)).write.parquet(f"{folder}/index")


def _find(keys: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The places of one block's keys; unknown keys are left out."""
    columns = ["doc", "shard", "at", "n_tokens", "start"]
    if not len(keys) or not len(index):
        return pd.DataFrame({c: pd.Series(dtype=object if c == "shard" else "int64") for c in columns})
    row = index.iloc[0]
    levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=int(n)).astype(bool) for b, n in zip(row["levels"], row["sizes"], strict=True)]
    key = _key(keys["doc"].to_numpy(), keys["copy"].to_numpy())
    slot = slots(levels, key)
    known = (slot >= 0) & (np.frombuffer(row["fingerprint"], "<u4")[slot] == _fingerprint(key))
    slot = slot[known]
    values = {c: np.frombuffer(row[c], "<i8")[slot] for c in columns[2:]}
    shard = np.array(row["shards"], object)[np.frombuffer(row["shard"], "<i4")[slot]]
    return pd.DataFrame({"doc": keys["doc"].to_numpy()[known], "shard": shard, **values})


def _read(dtype: str):
    width = np.dtype(dtype).itemsize

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs_of(batches, ["shard"]):
            with _open(group["shard"].iloc[0]) as file:
                for at in range(0, len(group), 1000):
                    some = group.iloc[at : at + 1000]
                    ids = [
                        np.frombuffer(file.read_at(n * width, a), dtype).astype("<u4").tobytes()
                        for a, n in zip(some["at"].tolist(), some["n_tokens"].tolist(), strict=True)
                    ]
                    yield some[["doc", "start", "n_tokens"]].assign(ids=ids)

    return rows


def read_tokens(spark: SparkSession, folder: str, keys: DataFrame, dtype: str = "<u2") -> DataFrame:
    """The ids of the documents named by `keys` (doc_id): doc_id, start, n_tokens, ids.

    ids are little-endian unsigned 32-bit, with the end id; start counts the ids
    of all documents before. A doc_id that repeats in `keys` gives as many of its
    records, in file order. Keys that the dataset lacks give no row.
    """
    index = spark.read.schema(_INDEX + ", blocks int").parquet(f"{folder}/index")
    first = index.select("blocks").first()
    wanted = _copies(keys.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc")), "doc")
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("doc", "copy"), F.lit(first[0] if first else 1)))
    found = wanted.groupBy("block").cogroup(index.drop("blocks").groupBy("block")).applyInPandas(_find, f"doc bigint, {_PLACE}")
    ids = found.repartition("shard").sortWithinPartitions("shard", "at").mapInPandas(
        _read(dtype), "doc bigint, start bigint, n_tokens bigint, ids binary"
    )
    return ids.select(F.expr(f"nullif(doc, {_NO_ID})").alias("doc_id"), "start", "n_tokens", "ids")
