"""Recovers block_times rows at forked heights, once later blocks show which sibling the chain kept.

A backfill leaves out every height that holds several blocks, and the height
above it. Here each forked height is looked at together with the heights above
it: a block is confirmed when a block DEPTH heights above descends from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators import blocks as block_ops
from chainlens.plans.backfill import block_time_rows, quarantine_blocks
from chainlens.plans.ranges import CONFIRMATION_DEPTH, near_heights
from chainlens.sources import storage
from chainlens.sources.tables import read_block_times


def forked_heights(raw: DataFrame, depth: int = CONFIRMATION_DEPTH) -> DataFrame:
    """Heights with several distinct blocks: chain, block_number, siblings and confirmed (arrays of hashes).

    Only heights up to `depth` above a fork are joined to it, so a group holds
    about `depth` narrow rows; the walk down the parents runs inside the row.
    """
    links = raw.select("chain", "block_number", "hash", "parent_hash")
    forks = (
        links.groupBy("chain", "block_number").agg(F.min("hash").alias("first"), F.max("hash").alias("last"))
        .where("first < last").select("chain", F.col("block_number").alias("fork"))
    )
    near = forks.select("chain", "fork", F.explode(F.sequence("fork", F.col("fork") + depth)).alias("block_number"))
    up = F.struct((F.col("block_number") - F.col("fork")).alias("up"), "hash", "parent_hash")
    groups = near.join(links, ["chain", "block_number"]).groupBy("chain", "fork").agg(F.collect_set(up).alias("blocks"))
    parents = lambda kept: F.transform(kept, lambda b: b["parent_hash"])
    confirmed = F.aggregate(
        F.sequence(F.lit(depth - 1), F.lit(1), F.lit(-1)),
        parents(F.filter("blocks", lambda b: b["up"] == depth)),
        lambda named, level: parents(
            F.filter("blocks", lambda b: (b["up"] == level) & F.coalesce(F.array_contains(named, b["hash"]), F.lit(False)))
        ),
    )
    siblings = F.transform(F.filter("blocks", lambda b: b["up"] == 0), lambda b: b["hash"])
    return groups.select("chain", F.col("fork").alias("block_number"), F.array_distinct(siblings).alias("siblings"), confirmed.alias("named")).select(
        "chain", "block_number", "siblings", F.array_intersect("siblings", "named").alias("confirmed")
    )


def settle_forked_blocks(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    work: str,
    stored: DataFrame | None = None,
    quarantine_root: str | None = None,
    depth: int = CONFIRMATION_DEPTH,
    ingestion_ts_ms: int | None = None,
) -> DataFrame:
    """Append the block_times rows that settled forks yield under `root`, and return them.

    A forked height is settled when exactly one of its blocks is confirmed; it
    then counts as holding only that block. It and the height above give rows by the rules of
    the backfill, unless a time is missing or the height is stored already. Blocks of
    unsettled heights are listed under `quarantine_root`, once.
    `work` is a new folder for the list of forks, which is read several times.
    """
    ts = ingestion_ts_ms if ingestion_ts_ms is not None else storage.now_ms()
    if stored is None and storage.has_parquet(spark, root):
        stored = read_block_times(spark, root)
    forked_heights(raw, depth).write.parquet(work)
    forks = spark.read.parquet(work)
    settled = forks.where(F.size("confirmed") == 1)
    if quarantine_root is not None:
        open_ = forks.where(F.size("confirmed") != 1)
        bad = open_.select("chain", "block_number", F.explode("siblings").alias("hash"), F.lit("conflicting_hash").alias("reason"))
        quarantine_blocks(spark, bad, quarantine_root)
    near = lambda low: settled.select(
        "chain", F.explode(F.sequence(F.col("block_number") + low, F.col("block_number") + 1)).alias("block_number")
    ).distinct()
    lost = settled.select("chain", F.explode(F.array_except("siblings", "confirmed")).alias("hash"))
    # The nested columns are read near the settled heights only.
    records = block_ops.block_records(raw.where(near_heights(near(-1))), distinct=False).join(near(-1), ["chain", "block_number"], "left_semi")
    linked = block_ops.linked_blocks(records.join(lost, ["chain", "hash"], "left_anti"))
    rows = block_time_rows(linked.join(near(0), ["chain", "block_number"], "left_semi"), ts).where("delta_since_parent_ms is not null")
    if stored is not None:
        rows = rows.join(stored.select("chain", "block_number").distinct(), ["chain", "block_number"], "left_anti")
    storage.write_block_times(rows.select(*schemas.BLOCK_TIMES_COLUMNS), root)
    return storage.read_written_block_times(spark, root, ts)
