"""Connected components of an edge list, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.tables import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, root) for every node of `edges` (a, b: bigint); root is the component's smallest node.

    Alternates two steps until nothing changes: every neighbour above a node
    moves to the node's smallest neighbour, then every node's lower neighbours
    do. Each step is an aggregate with a map-side phase and a join, so a node
    with very many neighbours is pre-aggregated and its join can be split.
    The state of each round is a written table. Loops (a = b) come back as
    their own component; an empty edge list gives an empty table.
    """
    loops = edges.filter("a = b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    state = work.write(edges.filter("a <> b").select("a", "b").distinct())
    before = None
    while True:
        both = state.select("a", "b").union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        up = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("m"))
        state = work.write(
            up.join(low, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(low.select("a", F.col("m").alias("b")))
            .distinct()
        )
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = state.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.union(members.select(F.col("root").alias("node"), "root")).union(loops).groupBy("node").agg(F.min("root").alias("root"))
