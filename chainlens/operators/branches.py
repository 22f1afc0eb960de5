"""Branches of a block chain: which one is final, and when the head moved from one to another.

Blocks form trees of any length with forks of any depth. Every block knows an ancestor
at some distance; joining that table with itself doubles the distance, so a chain of n
blocks takes log2(n) joins, each spread over all tasks. The tables of all distances are kept: with them
any two blocks find their common ancestor in as many small joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.plans.ranges import CONFIRMATION_DEPTH
from chainlens.sources.storage import Workspace
from chainlens.sources.tables import keep_first


def landed_blocks(arrivals: DataFrame, work: Workspace) -> DataFrame:
    """Each block once, with an `id` in order of arrival within its chain, and its parent's id (`up`) and time."""
    order = ["chain", "landed_at", "block_number", "hash"]
    blocks = keep_first(arrivals.select(*order, "parent_hash", "timestamp_ms"), ["chain", "hash"], ["landed_at"])
    blocks = work.write(blocks.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()))
    parents = blocks.select(
        "chain", F.col("hash").alias("parent_hash"), (F.col("block_number") + 1).alias("block_number"),
        F.col("id").alias("up"), F.col("timestamp_ms").alias("parent_ms"),
    )
    return work.write(blocks.join(parents, ["chain", "parent_hash", "block_number"], "left"))


def ancestors(blocks: DataFrame, work: Workspace) -> list[DataFrame]:
    """Tables (id, up, best): the ancestor 1, 2, 4, ... blocks down, and the best tip among the nearer descendants.

    The best tip is the highest, then the one that landed first, then the lowest hash. In the last
    table no block has an ancestor, and `best` covers all descendants.
    """
    best = F.struct((-F.col("block_number")).alias("depth"), "landed_at", "hash").alias("best")
    tables = [blocks.select("id", "up", best)]
    while not (table := tables[-1]).where("up is not null").isEmpty():
        above = table.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.min("best").alias("above"))
        far = table.select(F.col("id").alias("up"), F.col("up").alias("far"))
        # Blocks without an ancestor need no join; they would all meet under the null key.
        moved = table.where("up is not null").join(far, "up").select("id", F.col("far").alias("up"), "best")
        moved = moved.union(table.where("up is null").select("id", "up", "best"))
        tables.append(work.write(moved.join(above, "id", "left").select("id", "up", F.least("best", "above").alias("best"))))
    return tables


def canonical_chain(arrivals: DataFrame) -> DataFrame:
    """One row per block: is it an ancestor of its tree's tip (or the tip), and how many steps is it from such a block?

    Also the time since its parent, null if the parent has not landed. `arrivals` has chain,
    block_number, hash, parent_hash, timestamp_ms and landed_at; a parent stands one height lower.
    """
    work = Workspace(arrivals.sparkSession, "canonical-chain")
    blocks = landed_blocks(arrivals, work)
    best = ancestors(blocks, work)[-1].select("id", F.col("best.hash").alias("tip"))
    tips = blocks.where("up is null").join(best, "id").select("chain", "tip").distinct().withColumn("canonical", F.lit(True))
    marked = blocks.join(best, "id").join(tips, ["chain", "tip"], "left")
    marked = work.write(marked.withColumn("canonical", F.coalesce("canonical", F.lit(False))).drop("tip"))
    # From each abandoned block down to the final branch, again doubling the distance.
    parents = marked.select(F.col("id").alias("up"), F.col("canonical").alias("done"))
    off = work.write(marked.where("not canonical").join(parents, "up").select("id", "up", "done", F.lit(1).cast("bigint").alias("steps")))
    while not off.where("not done").isEmpty():
        far = off.select(F.col("id").alias("up"), F.col("up").alias("far"), F.col("done").alias("far_done"), F.col("steps").alias("far_steps"))
        moved = off.where("not done").join(far, "up").select("id", F.col("far").alias("up"), F.col("far_done").alias("done"), F.expr("steps + far_steps").alias("steps"))
        off = work.write(off.where("done").union(moved))
    return marked.join(off.select("id", "steps"), "id", "left").select(
        "chain", "block_number", "hash", "canonical", F.coalesce("steps", F.lit(0)).alias("fork_depth"),
        (F.col("timestamp_ms") - F.col("parent_ms")).alias("delta_since_parent_ms"),
    )


def heads(blocks: DataFrame) -> DataFrame:
    """The blocks that became their chain's head on landing: higher than all that landed before, with the height they replaced.

    `id` follows the order of arrival, so the highest block before a task's first one comes from one row per task and chain.
    """
    part = F.shiftright("id", 33)
    highest = blocks.groupBy("chain", part.alias("part")).agg(F.max("block_number").alias("top"))
    before = Window.partitionBy("chain").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    highest = highest.select("chain", "part", F.max("top").over(before).alias("before"))
    inside = Window.partitionBy("chain", "part").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    rows = blocks.select("chain", part.alias("part"), "id", "up", "hash", "block_number", "landed_at").join(highest, ["chain", "part"])
    replaced = F.greatest("before", F.max("block_number").over(inside))
    return rows.withColumn("replaced", replaced).where("replaced is null or block_number > replaced").drop("part", "before")


def _lifted(pairs: DataFrame, table: DataFrame, side: str) -> DataFrame:
    """`pairs` with the ancestor of their block `side` in `table` as `side`_up."""
    return pairs.join(table.select(F.col("id").alias(side), F.col("up").alias(f"{side}_up")), side, "left")


def reorg_history(arrivals: DataFrame, held_back: int = CONFIRMATION_DEPTH) -> DataFrame:
    """One row per change of head to another branch: the common ancestor, the blocks given up and those added.

    `covered` tells that holding back the newest `held_back` blocks would have hidden the change.
    A new head that builds on the old one is no change of branch, nor is one without a common ancestor.
    """
    work = Workspace(arrivals.sparkSession, "reorg-history")
    blocks = landed_blocks(arrivals, work)
    tables = ancestors(blocks, work)[:-1]
    new = heads(blocks)
    # Heads only grow, so a height names at most one.
    old = new.select("chain", F.col("block_number").alias("replaced"), F.col("id").alias("b"), F.col("hash").alias("old_head"))
    pairs = new.join(old, ["chain", "replaced"]).where(F.coalesce(F.col("up") != F.col("b"), F.lit(True)))
    pairs = pairs.select(
        "chain", F.col("hash").alias("new_head"), "old_head", "landed_at", F.col("block_number").alias("new_number"),
        F.col("replaced").alias("old_number"), F.col("id").alias("a"), "b",
    ).withColumn("ahead", F.expr("new_number - old_number"))
    # Go down from the new head to the old one's height ...
    pairs = work.write(pairs.where(F.col("ahead") < 1 << len(tables)))
    for k, table in enumerate(tables):
        hit = F.col("ahead").bitwiseAND(1 << k) != 0
        pairs = work.write(_lifted(pairs, table, "a").withColumn("a", F.when(hit, F.col("a_up")).otherwise(F.col("a"))).drop("a_up").where("a is not null"))
    # ... and from both as long as they differ.
    pairs = pairs.where("a <> b").withColumn("down", F.lit(0).cast("bigint"))
    for k in reversed(range(len(tables))):
        pairs = _lifted(_lifted(pairs, tables[k], "a"), tables[k], "b")
        apart = F.coalesce(F.col("a_up") != F.col("b_up"), F.lit(False))
        pairs = work.write(pairs.select(
            *[c for c in pairs.columns if c not in ("a", "b", "a_up", "b_up", "down")],
            F.when(apart, F.col("a_up")).otherwise(F.col("a")).alias("a"), F.when(apart, F.col("b_up")).otherwise(F.col("b")).alias("b"),
            F.when(apart, F.col("down") + (1 << k)).otherwise(F.col("down")).alias("down"),
        ))
    if tables:
        pairs = _lifted(_lifted(pairs, tables[0], "a"), tables[0], "b").where("a_up = b_up")
    depth = F.col("down") + 1
    return pairs.select(
        "chain", "new_head", "old_head", "landed_at", (F.col("old_number") - depth).alias("ancestor_number"),
        depth.alias("depth"), (F.col("ahead") + depth).alias("added"), (depth <= held_back).alias("covered"),
    )
