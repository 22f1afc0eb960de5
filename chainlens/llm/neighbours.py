"""Approximate nearest neighbours with a hierarchical k-means tree and best-bin-first search.

A tree is fitted on a bounded sample and every vector sent down to its leaf.
Leaves that hold too many vectors get a tree of their own, fitted on a sample of
them, and so on, so the tree grows with the table and leaves stay small. A query
visits leaves in the order in which a priority queue of nodes, nearest centre
first, reaches them. How many leaves of a tree it visits is calibrated on sample
queries: the visits widen until they hold the target share of the true neighbours.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.tables import Workspace

SAMPLE = 20_000
BRANCHES = 8
LEAF = 100
CALIBRATION_QUERIES = 300
RECALL = 0.97
# Leaves with more vectors are divided by a tree of their own.
CROWDED = 20_000
# Vectors of a leaf, and queries of a leaf, that one task handles.
LEAF_PART = 20_000
QUERY_PART = 2_000
_PLACED = "vec_id bigint, embedding array<double>, leaf bigint"


class Tree:
    """Centres of a hierarchical k-means; `children[i]` is None for a leaf.

    `held` counts the fitted vectors of each leaf, `enough` is the calibrated number of leaf visits.
    """

    def __init__(self, vectors: np.ndarray, k: int):
        rng = np.random.default_rng(7)
        self.centres: list[np.ndarray] = [vectors.mean(axis=0)]
        self.children: list[list[int] | None] = [None]
        todo = [(0, vectors)]
        while todo:
            node, own = todo.pop()
            if len(own) <= LEAF or (own == own[0]).all():
                continue
            centres = own[rng.choice(len(own), BRANCHES, replace=False)]
            for _ in range(10):
                near = _nearest(own, centres)
                centres = np.stack([own[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(len(centres))])
            near = _nearest(own, centres)
            used = np.unique(near)
            if len(used) < 2:
                continue
            self.children[node] = []
            for c in used:
                self.children[node].append(len(self.centres))
                todo.append((len(self.centres), own[near == c]))
                self.centres.append(centres[c])
                self.children.append(None)
        leaf = self.leaves(vectors)
        self.held = dict(zip(*(x.tolist() for x in np.unique(leaf, return_counts=True)), strict=True))
        self.enough = self._calibrated(vectors, leaf, k)

    def _calibrated(self, sample: np.ndarray, leaf: np.ndarray, k: int) -> int:
        """Leaf visits that hold RECALL of the sample queries' true neighbours."""
        needed = []
        for q in range(0, len(sample), max(1, len(sample) // CALIBRATION_QUERIES)):
            distance = ((sample - sample[q]) ** 2).sum(axis=1)
            distance[q] = np.inf
            near = np.argsort(distance)[: min(k, len(sample) - 1)]
            rank = {node: i for i, node in enumerate(self.visits(sample[q]), 1)}
            needed += [rank[leaf[i]] for i in near]
        return int(np.quantile(needed, RECALL, method="higher")) if needed else 1

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest centre at every level."""
        at, todo = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, own = todo.pop()
            if self.children[node] is None:
                at[own] = node
            elif len(own):
                near = _nearest(vectors[own], np.stack([self.centres[c] for c in self.children[node]]))
                todo += [(c, own[near == i]) for i, c in enumerate(self.children[node])]
        return at

    def searched(self, query: np.ndarray, k: int) -> Iterator[int]:
        """The leaves that a query visits: the calibrated number, and on until they hold more than 2 * k vectors."""
        seen = found = 0
        for leaf in self.visits(query):
            if seen >= self.enough and found > 2 * k:
                break
            seen += 1
            found += self.held.get(leaf, 0)
            yield leaf

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.children[node] is None:
                yield node
            else:
                for c in self.children[node]:
                    heapq.heappush(queue, (float(((self.centres[c] - query) ** 2).sum()), c))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column]) if len(column) else np.zeros((0, 1))


def _visiting(pdf: pd.DataFrame, tree: Tree, k: int) -> pd.DataFrame:
    """A row for each query and leaf that it visits."""
    out = [(i, v, leaf) for i, v in zip(pdf["vec_id"], pdf["embedding"], strict=True) for leaf in tree.searched(np.asarray(v, np.float64), k)]
    return pd.DataFrame(out, columns=["vec_id", "embedding", "leaf"])


def _placed(pdf: pd.DataFrame, tree: Tree) -> pd.DataFrame:
    return pdf[["vec_id", "embedding"]].assign(leaf=tree.leaves(_vectors(pdf["embedding"])))


def _parts(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Each leaf of `rows` with the number of parts of about `size` rows that it makes."""
    return rows.groupBy("leaf").agg(F.ceil(F.count("*") / size).alias(name))


def _divided(data: DataFrame, visits: DataFrame, k: int, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Vectors and visits with crowded leaves divided by trees of their own, until none is crowded or can be divided."""
    done: list[tuple[DataFrame, DataFrame]] = []
    while True:
        crowded = work.write(data.groupBy("leaf").agg(F.count("*").alias("n")).filter(F.col("n") > CROWDED))
        if crowded.isEmpty():
            break

        def fitted(own: pd.DataFrame) -> pd.DataFrame:
            tree = Tree(_vectors(own.sort_values("vec_id")["embedding"]), k)
            return pd.DataFrame({"leaf": own["leaf"].iloc[:1], "tree": [pickle.dumps(tree) if len(tree.held) > 1 else None]})

        # A hash of the id picks about SAMPLE vectors of each crowded leaf.
        chosen = data.join(crowded, "leaf").filter(F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.col("n")) < SAMPLE).drop("n")
        trees = work.write(chosen.groupBy("leaf").applyInPandas(fitted, "leaf bigint, tree binary")).filter("tree is not null")
        if trees.isEmpty():
            break

        def sent(rows: DataFrame, size: int, step) -> DataFrame:
            def below(own: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
                if not len(own):
                    return pd.DataFrame(columns=["vec_id", "embedding", "leaf", "above"])
                return step(own, pickle.loads(tree["tree"].iloc[0])).assign(above=own["leaf"].iloc[0])

            parts = _parts(rows, size, "parts").join(trees, "leaf")
            salted = rows.join(parts.drop("tree"), "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
            copies = parts.select(
                F.col("leaf").alias("divided"), "tree", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")
            )
            lower = salted.groupBy("leaf", "part").cogroup(copies.groupBy("divided", "part")).applyInPandas(below, f"{_PLACED}, above bigint")
            return lower.select("vec_id", "embedding", F.xxhash64("above", "leaf").alias("leaf"))

        done.append((data.join(trees, "leaf", "left_anti"), visits.join(trees, "leaf", "left_anti")))
        data, visits = (
            work.write(sent(data, LEAF_PART, _placed)),
            work.write(sent(visits, QUERY_PART, lambda own, tree: _visiting(own, tree, k))),
        )
    for own, asked in done:
        data, visits = data.unionByName(own), visits.unionByName(asked)
    return data, visits


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` nearest vectors found for each query: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id (bigint) and embedding (array of float or double);
    other columns are ignored. score is the Euclidean distance in double
    precision; ties go to the smaller vec_id. A vector with the query's own id
    is no neighbour; repeated rows of an id count once. Ids or vectors that are
    null, all zero, of another length than most, or hold null, infinite or NaN take no part. A
    query with fewer than `k` candidates gets them all. Empty tables give none.

    Every tree is fitted on about SAMPLE vectors at most and all vectors are
    searched through them. Of equal vectors only the k + 1 with the smallest ids
    can be among a query's nearest; the others are settled before the search.
    A leaf is split over tasks by its own number of vectors and of queries.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "neighbours")
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(embedding, x -> x <> 0)"
    clean = lambda df: df.filter("vec_id is not null and embedding is not null").filter(finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    rows, asked = clean(vectors), clean(queries)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    rows, asked = rows.filter(F.size("embedding") == sizes["size"]), asked.filter(F.size("embedding") == sizes["size"])
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    rows = work.write(rows.withColumn("copy", F.dense_rank().over(equal)).filter(F.col("copy") <= k + 1).drop("copy"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas().drop_duplicates("vec_id")
    shared = spark.sparkContext.broadcast(Tree(_vectors(sample["embedding"]), k))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from (_placed(pdf, shared.value) for pdf in batches if len(pdf))

    def visiting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from (_visiting(pdf, shared.value, k) for pdf in batches)

    data, visits = _divided(work.write(rows.mapInPandas(placed, _PLACED)), work.write(asked.mapInPandas(visiting, _PLACED)), k, work)
    split = _parts(data, LEAF_PART, "parts").join(_parts(visits, QUERY_PART, "blocks"), "leaf")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    data = data.join(split, "leaf").withColumn("part", own("parts")).withColumn("block", every("blocks")).drop("parts", "blocks")
    visits = visits.join(split, "leaf").withColumn("block", own("blocks")).withColumn("part", every("parts")).drop("parts", "blocks")

    def search(query: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(query) and len(own):
            own = own.drop_duplicates("vec_id").sort_values("vec_id")
            ids, points = own["vec_id"].to_numpy(), _vectors(own["embedding"])
            for i, v in zip(query["vec_id"], query["embedding"], strict=True):
                score = np.sqrt(((points - np.asarray(v, np.float64)) ** 2).sum(axis=1))
                score[ids == i] = np.inf
                order = np.argsort(score, kind="stable")[:k]
                out += [(i, ids[j], score[j]) for j in order if score[j] < np.inf]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    by = ["leaf", "part", "block"]
    near = visits.groupBy(*by).cogroup(data.groupBy(*by)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    near = near.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
    return near.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
