"""Near-duplicate documents by minhash signatures and an inverted join on their coordinates.

A document is the set of its distinct word shingles. Its signature holds the
smallest value of the set under MINIMA hash functions; a coordinate combines
GROUPED of these minima.

1. Every distinct set is posted under each coordinate and value. Postings with
   the same members are merged once, the others of them skipped.
2. Within a posting the colliding minima of two sets are counted. A pair that
   falls short in the first HEAD minima is not counted further. Pairs above the
   match threshold make families; a posting gives a spanning forest of its
   pairs, never all of them.
3. Within a family pairs above the threshold are compared on their full shingle
   sets, unless they are already linked through others. Only these confirmed
   links join documents.

The signature decides only what is compared. Two sets at the similarity limit
are missed with a probability of about six in a million, and less above the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm import arrays
from chainlens.llm.components import connected_components
from chainlens.llm.tables import Workspace, runs_of, whole_runs

MINIMA = 100
GROUPED = 5
COORDINATES = 48
# Of two sets at the limit similarity s, about s * MINIMA minima match; this many fewer are let through.
MATCH_MARGIN = 20
HEAD = 60
# Sets of a posting or family that one task compares with each other; larger ones are dealt out as pairs of blocks.
BLOCK = 4096

_rng = np.random.default_rng(20240607)
_FACTORS = _rng.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PICKS = np.stack([_rng.choice(MINIMA, GROUPED, replace=False) for _ in range(COORDINATES)])


def _minima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Smallest value of every non-empty set under each hash function; one row per set."""
    out = np.empty((len(offsets) - 1, MINIMA), np.uint64)
    for i, f in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(values * f, offsets[:-1])
    return out


def _signatures(words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [t.lower() for t in arrays.as_bytes(pdf["text"])]  # of bytes: A-Z only
            for a, b in arrays.slices([len(t) for t in texts]):
                values, offsets = arrays.shingles(texts[a:b], words)
                size = np.diff(offsets)
                full = size > 0
                node = np.zeros(b - a, np.uint64)
                coords, sketches = [None] * (b - a), [None] * (b - a)
                if full.any():
                    starts = np.concatenate([offsets[:-1][full], offsets[-1:]])
                    node[full] = arrays.mix(np.add.reduceat(arrays.mix(values), starts[:-1]) + size[full].astype(np.uint64))
                    low = _minima(values, starts)
                    key = np.arange(COORDINATES, dtype=np.uint64) + np.uint64(1)
                    key = np.broadcast_to(key, (len(low), COORDINATES))
                    for g in range(GROUPED):
                        key = arrays.mix(key * _FACTORS[0] + low[:, _PICKS[:, g]])
                    short = (low >> np.uint64(40)).astype(np.uint8)
                    for i, k, x in zip(np.flatnonzero(full), key.view(np.int64), short, strict=True):
                        coords[i], sketches[i] = k, x.tobytes()
                yield pd.DataFrame(
                    {"doc_id": pdf["doc_id"].iloc[a:b].array, "text_key": pdf["text_key"].iloc[a:b].array,
                     "n_shingles": size, "node": node.view(np.int64), "coordinates": coords, "sketch": sketches}
                )

    return rows


def _colliding(sketches: np.ndarray, one: np.ndarray, least: int) -> np.ndarray:
    """Indexes of the sketches that agree with `one` in at least `least` minima."""
    head = np.count_nonzero(sketches[:, :HEAD] == one[:HEAD], axis=1)
    open_ = np.flatnonzero(head >= least - (MINIMA - HEAD))
    return open_[head[open_] + np.count_nonzero(sketches[open_, HEAD:] == one[HEAD:], axis=1) >= least]


def _forest(sketches: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Pairs above the match threshold that join all sketches which any such pairs join.

    A sketch is counted against one member of each tree first, and against the
    others only of trees that it has not joined.
    """
    tree, heads, out = np.zeros(len(sketches), np.int64), [0], []
    for i in range(1, len(sketches)):
        joined = [heads[h] for h in _colliding(sketches[heads], sketches[i], least)]
        out += [(i, h) for h in joined]
        if len(joined) < len(heads):
            others = np.flatnonzero(~np.isin(tree[:i], joined))
            others = others[_colliding(sketches[others], sketches[i], least)]
            trees, first = np.unique(tree[others], return_index=True)
            out += [(i, int(j)) for j in others[first]]
            joined += trees.tolist()
        tree[i] = joined[0] if joined else i
        if len(joined) > 1:
            tree[:i][np.isin(tree[:i], joined)] = joined[0]
        heads = [h for h in heads if h not in joined[1:]] + ([] if joined else [i])
    return out


def _collisions(percent: int):
    """Pairs of each posting above the match threshold, without those that others make needless."""
    least = percent * MINIMA // 100 - MATCH_MARGIN

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_runs(batches, ["coordinate", "left", "right"]):
            node = group["node"].to_numpy()
            sketches = np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(len(group), MINIMA)
            keys = group[["coordinate", "left", "right"]].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
            sizes = np.diff(np.append(starts, len(group)))
            two = starts[sizes == 2]
            two = two[np.count_nonzero(sketches[two] == sketches[two + 1], axis=1) >= least]
            found = [(two, two + 1)]
            for at, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                pairs = np.array(_forest(sketches[at : at + n], least), np.int64).reshape(-1, 2) + at
                found.append((pairs[:, 0], pairs[:, 1]))
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pd.DataFrame({"a": node[a], "b": node[b]})

    return rows


def _dealt(members: DataFrame, group: str, values: list[str]) -> DataFrame:
    """Members of each group in tasks: one for each pair of its `blocks` blocks, sorted."""
    return (
        members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select(group, F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "node", *values)
        .repartition(group, "left", "right")
        .sortWithinPartitions(group, "left", "right", "node")
    )


def _sets(words: int):
    """Each document's shingle set and the low 16 bits of its minima."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [t.lower() for t in arrays.as_bytes(pdf["text"])]  # of bytes: A-Z only
            for a, b in arrays.slices([len(t) for t in texts]):
                values, offsets = arrays.shingles(texts[a:b], words)
                low = (_minima(values, offsets) >> np.uint64(40)).astype(np.uint16)
                yield pdf.iloc[a:b][["family", "blocks", "node"]].assign(
                    minima=[x.tobytes() for x in low],
                    shingles=[values[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:], strict=True)],
                )

    return rows


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether intersection / union of two sorted sets is at least `percent` / 100, in whole numbers."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < percent * len(b):
        return False
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    common = int(np.count_nonzero(b[at] == a))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _linked(minima: np.ndarray, sets: list[np.ndarray], side: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Confirmed links that join all sets joined by any link; `side`: only between different sides.

    Sets already joined are not compared again, so a family of n copies takes
    about n comparisons and gives fewer than n links.
    """
    joined = np.arange(len(sets))
    out = []
    for i in range(1, len(sets)):
        matches = np.count_nonzero(minima[:i] == minima[i], axis=1)
        open_ = (matches >= percent * MINIMA // 100 - MATCH_MARGIN) & (joined[:i] != joined[i])
        if side is not None:
            open_ &= side[:i] != side[i]
        matches[~open_] = -1
        for j in np.argsort(-matches, kind="stable")[: int(open_.sum())]:
            if joined[j] != joined[i] and similar(sets[i], sets[j], percent):
                out.append((i, int(j)))
                joined[joined == joined[j]] = joined[i]
    return out


def _links(percent: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs_of(batches, ["family", "left", "right"]):
            group = group.drop_duplicates("node")
            if len(group) < 2:
                continue
            minima = np.frombuffer(b"".join(group["minima"]), np.uint16).reshape(len(group), MINIMA)
            sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
            crossing = group["left"].iloc[0] != group["right"].iloc[0]
            node = group["node"].to_numpy()
            found = _linked(minima, sets, group["block"].to_numpy() if crossing else None, percent)
            if found:
                yield pd.DataFrame({"a": [node[i] for i, _ in found], "b": [node[j] for _, j in found]})

    return rows


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every row's doc_id, text_key, n_shingles and root, the same for all rows of a group; null without words."""
    work = Workspace(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    signed = work.write(
        source.mapInPandas(
            _signatures(words),
            "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, coordinates array<bigint>, sketch binary",
        )
    )
    real = signed.filter("n_shingles > 0")
    # Of equal sets the copy of the smallest (doc_id, text) stands for all.
    nodes = real.groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("one"))
    signatures = real.join(nodes, "node").filter(
        F.col("one.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("one.text_key") == F.col("text_key"))
    )
    posted = signatures.select("node", F.explode("coordinates").alias("coordinate"))
    postings = (
        posted.groupBy("coordinate")
        .agg(F.count("*").alias("n"), F.min("node").alias("first"), F.max("node").alias("last"), F.expr("bit_xor(xxhash64(node))").alias("rest"))
        .filter("first < last")
        .groupBy("n", "first", "last", "rest")
        .agg(F.min("coordinate").alias("coordinate"))
        .select("coordinate", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    )
    merged = posted.join(postings, "coordinate").distinct().join(signatures.select("node", "sketch").dropDuplicates(["node"]), "node")
    collisions = work.write(_dealt(merged, "coordinate", ["sketch"]).mapInPandas(_collisions(percent), "a bigint, b bigint"))
    families = work.write(connected_components(collisions, work))
    sizes = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = families.join(sizes, "root").join(nodes, "node").select(
        "node", F.col("root").alias("family"), "blocks", "one.text_key",
        F.col("one.doc_id").alias("doc_id"),
    )
    texts = source.join(
        members, source["doc_id"].eqNullSafe(members["doc_id"]) & (source["text_key"] == members["text_key"])
    ).select("family", "blocks", "node", "text")
    sets = texts.mapInPandas(_sets(words), "family bigint, blocks bigint, node bigint, minima binary, shingles binary")
    links = work.write(_dealt(sets, "family", ["minima", "shingles"]).mapInPandas(_links(percent), "a bigint, b bigint"))
    placed = signed.drop("coordinates", "sketch").join(connected_components(links, work), "node", "left")
    return placed.withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))).drop("node")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every row's group of near-duplicates: doc_id, text_key, n_shingles, component_id, kept.

    `docs` has doc_id (bigint) and text (string); other columns are ignored.
    Words are runs without ASCII white space, A-Z lower-cased. Two documents are
    linked when their sets of `words`-word shingles have an intersection of at
    least `percent` % of their union; a text with fewer words is one shingle,
    one without words (or null) is linked with nothing. component_id is the
    smallest doc_id of all documents reachable over links, kept tells that it is
    the row's own. text_key is the xxhash64 of the text. Repeated rows get equal results. Null ids are passed over when the smallest is chosen;
    a group of null ids alone has a null component_id. An empty table gives none.

    Postings and families are compared by one task for each pair of blocks of
    4096 different sets; exact copies count as one set.
    """
    placed = _grouped(docs, words, percent)
    first = placed.groupBy("root").agg(F.min("doc_id").alias("component_id")).filter("root is not null")
    return placed.join(first, "root", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def remove_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each group of near-duplicates: that of the smallest doc_id.

    A null id comes after all others. Of different texts with that id the one
    with the smallest xxhash64 stays, of rows that repeat both any one. Rows
    without words belong to no group and all stay.
    """
    placed = _grouped(docs, words, percent).filter("root is not null")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    one = placed.groupBy("root").agg(F.min(order).alias("one"))
    texts = placed.groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("copies")).join(one, "root")
    other = ~(F.col("doc_id").eqNullSafe(F.col("one.doc_id")) & (F.col("text_key") == F.col("one.text_key")))
    keys = lambda df: df.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
    same = lambda df: docs["doc_id"].eqNullSafe(df["_id"]) & (F.xxhash64(docs["text"]) == df["_text"])
    settled = Workspace(docs.sparkSession, "near-duplicates-kept").write(texts.select("doc_id", "text_key", "copies", other.alias("gone")))
    not_once, repeated = keys(settled.filter("gone or copies > 1")), keys(settled.filter("not gone and copies > 1"))
    return docs.join(not_once, same(not_once), "left_anti").unionByName(
        docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    )
