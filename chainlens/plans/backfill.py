"""Incremental backfills from landed raw blocks to the stored datasets.

Each run works out its height range per chain (`ranges.resolve_ranges`: one
row per chain reaches the driver), scans only those heights (the bounds are
literals, so they reach the Parquet scan), builds the rows in one plan and
appends them. Rows already stored at the same key are anti-joined away, so a
rerun, or an explicit start below the stored maximum, appends nothing twice.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions import extract, timeutil
from chainlens.operators import blocks as block_ops
from chainlens.operators import offline as offline_ops
from chainlens.plans.ranges import (
    CONFIRMATION_DEPTH,
    LOOKBACK_BLOCKS,
    HeightRange,
    height_maxima,
    near_heights,
    resolve_ranges,
)
from chainlens.sources import storage
from chainlens.sources.tables import read_block_times, read_offline_operators


def block_time_rows(linked: DataFrame, ingestion_ts_ms: int) -> DataFrame:
    """block_times rows from linked blocks: UTC timestamp, UTC date and the write time."""
    return linked.select(
        "chain",
        "block_number",
        "hash",
        "parent_hash",
        "timestamp_ms",
        timeutil.timestamp_of_ms(F.col("timestamp_ms")).alias("timestamp_utc"),
        "delta_since_parent_ms",
        F.lit(ingestion_ts_ms).cast("bigint").alias("ingestion_ts_ms"),
        "contained_store_segment_headers",
        "bundle_count",
        "consensus_block_hash",
        timeutil.utc_date_of_ms(F.col("timestamp_ms")).alias("date"),
    )


def _in_ranges(ranges: list[HeightRange], below: int = 0, chain: bool = True) -> Column:
    conds = []
    for r in ranges:
        c = F.col("block_number").between(F.lit(r.start - below), F.lit(r.end))
        if chain:
            c = (F.col("chain") == F.lit(r.chain)) & c
        conds.append(c)
    return reduce(lambda a, b: a | b, conds)


def _maxima(raw: DataFrame, chains: list[str], block_times: DataFrame | None = None,
            offline_operators: DataFrame | None = None) -> dict[str, tuple[int | None, int | None]]:
    """(highest landed, highest stored) height per chain, in one small job (one row per chain)."""
    rows = height_maxima(raw.where(F.col("chain").isin(chains)), block_times, offline_operators).collect()
    col = "_bt_max" if offline_operators is None else "_off_max"
    return {r["chain"]: (r["tip_height"], r[col]) for r in rows}


def scoped_records(raw: DataFrame, ranges: list[HeightRange], segment_section: str = extract.SEGMENT_SECTION) -> DataFrame:
    """Narrow records of the raw blocks in the ranges and the height just below each."""
    return block_ops.block_records(raw.where(_in_ranges(ranges, below=1)), distinct=False, segment_section=segment_section)


def linked_rows_in_ranges(raw: DataFrame, ranges: list[HeightRange], ingestion_ts_ms: int,
                          records: DataFrame | None = None) -> DataFrame:
    """block_times rows of non-conflicted blocks in the ranges whose parent is the one block below."""
    rec = records if records is not None else scoped_records(raw, ranges)
    linked = block_ops.linked_blocks(rec).where(_in_ranges(ranges))
    return block_time_rows(linked, ingestion_ts_ms)


def quarantine_blocks(spark: SparkSession, bad: DataFrame, root: str) -> None:
    """Append blocks (chain, hash and more) to the quarantine list under `root`, each once."""
    if storage.has_parquet(spark, root):
        known = spark.read.schema(bad.schema).parquet(root)
        bad = bad.join(known.select("chain", "hash").distinct(), ["chain", "hash"], "left_anti").select(*bad.columns)
    bad.write.mode("append").partitionBy("chain").parquet(root)


def backfill_block_times(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    stored: DataFrame | None = None,
    k: int = CONFIRMATION_DEPTH,
    start: int | None = None,
    end: int | None = None,
    lookback: int = LOOKBACK_BLOCKS,
    ingestion_ts_ms: int | None = None,
    max_rows: int = storage.MAX_ROWS_PER_FILE,
    quarantine_root: str | None = None,
) -> DataFrame:
    """Append new block_times rows of both chains under `root` and return them.

    `stored` is the existing dataset used to resume (default: what `root`
    holds). Per chain, end = tip - k and start = stored maximum + 1, else
    max(1, end - lookback); an explicit start or end overrides them. A block's
    parent may lie just below start. Conflicted heights (several distinct
    hashes) yield no row; with `quarantine_root` their blocks are written there, once.
    """
    ts = ingestion_ts_ms if ingestion_ts_ms is not None else storage.now_ms()
    if stored is None and storage.has_parquet(spark, root):
        stored = read_block_times(spark, root)
    ranges = resolve_ranges(
        _maxima(raw, list(schemas.CHAINS), block_times=stored),
        list(schemas.CHAINS),
        k=k,
        start=start,
        end=end,
        default_start=lambda e: max(1, e - lookback),
    )
    active = [r for r in ranges.values() if not r.empty]
    if not active:
        return spark.createDataFrame([], schemas.BLOCK_TIMES)
    # The nested raw rows are read once: the narrow records feed both the new
    # rows and the quarantine list, and are kept for this run only.
    rec = scoped_records(raw, active)
    if quarantine_root is not None:
        rec = rec.persist()
    try:
        rows = linked_rows_in_ranges(raw, active, ts, records=rec)
        if stored is not None:
            have = stored.where(_in_ranges(active)).select("chain", "block_number").distinct()
            rows = rows.join(have, ["chain", "block_number"], "left_anti")
        if quarantine_root is not None:
            # Before the block rows: once these are stored, the next run starts above them.
            bad = block_ops.validate_records(rec.where(_in_ranges(active))).where(
                F.col("reason") == F.lit("conflicting_hash")
            )
            quarantine_blocks(spark, bad, quarantine_root)
        storage.write_block_times(rows, root, max_rows)
    finally:
        if quarantine_root is not None:
            rec.unpersist()
    return storage.read_written_block_times(spark, root, ts).where(_in_ranges(active))


def backfill_chain(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    chain: str,
    start_time: datetime.datetime,
    block_count: int,
    stored_name: str | None = None,
    stored: DataFrame | None = None,
    ingestion_ts_ms: int | None = None,
) -> DataFrame:
    """Append block_times rows of one chain from a start time on, and return them.

    The range starts at the lowest non-conflicted height whose block has a time at or
    after `start_time` (with a time zone) and covers `block_count` heights, landed or not; it neither
    resumes nor holds back heights. Rows are filed under `stored_name` (default:
    the chain's own name), and heights stored under that name are left alone.
    To report on a renamed chain, read it with `tables.with_chain_names`.
    """
    ts = ingestion_ts_ms if ingestion_ts_ms is not None else storage.now_ms()
    name = stored_name or chain
    if stored is None and storage.has_parquet(spark, root):
        stored = read_block_times(spark, root)
    start_ms = int(start_time.timestamp() * 1000)
    start = (
        raw.where(F.col("chain") == F.lit(chain))
        .groupBy("block_number")
        .agg(F.min("hash").alias("first"), F.max("hash").alias("last"), F.max(extract.resolved_timestamp()).alias("time"))
        .where((F.col("first") == F.col("last")) & (F.col("time") >= F.lit(start_ms)))
        .agg(F.min("block_number"))
        .first()[0]
    )
    if start is None:
        return spark.createDataFrame([], schemas.BLOCK_TIMES)
    end = start + block_count - 1
    filed = _in_ranges([HeightRange(name, None, start, end)])
    rows = linked_rows_in_ranges(raw, [HeightRange(chain, None, start, end)], ts)
    rows = rows.withColumn("chain", F.lit(name))
    if stored is not None:
        rows = rows.join(stored.where(filed).select("block_number").distinct(), "block_number", "left_anti")
    storage.write_block_times(rows, root)
    return storage.read_written_block_times(spark, root, ts).where(filed)


def resume_chain(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    chain: str = schemas.CONSENSUS,
    stored: DataFrame | None = None,
    k: int = 12,
    start: int | None = None,
    end: int | None = None,
    segment_section: str = extract.SEGMENT_SECTION,
    lookback: int = LOOKBACK_BLOCKS,
    ingestion_ts_ms: int | None = None,
) -> DataFrame:
    """Append new block_times rows of one chain under `root`, from where that chain stopped, and return them.

    The chain has its own confirmation depth `k`, start and end, with the meaning they have for
    `backfill_block_times`. The other chain's blocks, landed or stored, are neither read nor changed.
    """
    ts = ingestion_ts_ms if ingestion_ts_ms is not None else storage.now_ms()
    if stored is None and storage.has_parquet(spark, root):
        stored = read_block_times(spark, root)
    own = F.col("chain") == F.lit(chain)
    stored = stored.where(own) if stored is not None else None
    found = resolve_ranges(_maxima(raw, [chain], stored), [chain], k, start, end, lambda e: max(1, e - lookback))[chain]
    if found.empty:
        return spark.createDataFrame([], schemas.BLOCK_TIMES)
    rows = linked_rows_in_ranges(raw, [found], ts, scoped_records(raw, [found], segment_section))
    if stored is not None:
        rows = rows.join(stored.where(_in_ranges([found])).select("block_number").distinct(), "block_number", "left_anti")
    storage.write_block_times(rows, root)
    return storage.read_written_block_times(spark, root, ts).where(_in_ranges([found]))


def epoch_blocks(raw: DataFrame, timed: bool = True) -> DataFrame:
    """The non-conflicted epoch blocks among consensus `raw`, with their events (and times, if `timed`).

    One `groupBy(height)` finds heights with a single distinct hash; only epoch
    blocks carry their (narrow) event payload through it.
    """
    blocks = offline_ops.consensus_event_blocks(raw, distinct=False, timed=timed)
    payload = F.when(
        F.size("epochs") > 0, F.struct("hash", "timestamp_ms", "epochs", "offlines")
    )
    per_height = blocks.groupBy("block_number").agg(
        F.collect_set("hash").alias("_hashes"), F.collect_set(payload).alias("_payloads")
    )
    return per_height.where(
        (F.size("_hashes") == 1) & (F.size("_payloads") > 0)
    ).select(
        "block_number",
        F.get(F.col("_payloads"), 0)["hash"].alias("hash"),
        F.get(F.col("_payloads"), 0)["timestamp_ms"].alias("timestamp_ms"),
        F.get(F.col("_payloads"), 0)["epochs"].alias("epochs"),
        F.get(F.col("_payloads"), 0)["offlines"].alias("offlines"),
    )


def offline_rows(raw: DataFrame, ingestion_ts_ms: int) -> DataFrame:
    """offline_operators rows of the non-conflicted epoch blocks among consensus `raw`.

    Their events are found first, from the `events` column alone. Block times come from the wide
    extrinsics, which are then read near the heights of these events only.
    """
    work = storage.Workspace(raw.sparkSession, "offline-events")
    found = work.write(offline_ops.offline_events_with_epoch(epoch_blocks(raw, timed=False)).drop("timestamp_ms"))
    consensus = F.lit(schemas.CONSENSUS)
    near = raw.where(near_heights(found.select(consensus.alias("chain"), "block_number")) & (F.col("chain") == consensus))
    times = near.select("hash", extract.resolved_timestamp().alias("timestamp_ms")).groupBy("hash").agg(F.min("timestamp_ms").alias("timestamp_ms"))
    return offline_ops.offline_rows_from_events(found.join(times, "hash"), ingestion_ts_ms)


def backfill_offline_operators(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    stored: DataFrame | None = None,
    k: int = CONFIRMATION_DEPTH,
    start: int | None = None,
    end: int | None = None,
    ingestion_ts_ms: int | None = None,
) -> DataFrame:
    """Append new offline_operators rows under `root` and return them.

    Consensus chain only: end = tip - k, start = stored maximum block_number + 1,
    else 1. One row per operator-offline event of a non-conflicted block in range
    that completes an epoch; events of other blocks are dropped.
    """
    ts = ingestion_ts_ms if ingestion_ts_ms is not None else storage.now_ms()
    if stored is None and storage.has_parquet(spark, root):
        stored = read_offline_operators(spark, root)
    ranges = resolve_ranges(
        _maxima(raw, [schemas.CONSENSUS], offline_operators=stored),
        [schemas.CONSENSUS],
        k=k,
        start=start,
        end=end,
        default_start=lambda e: 1,
    )
    active = [r for r in ranges.values() if not r.empty]
    if not active:
        return spark.createDataFrame([], schemas.OFFLINE_OPERATORS)
    scoped = raw.where(_in_ranges(active))
    rows = offline_rows(scoped, ts)
    if stored is not None:
        have = stored.where(_in_ranges(active, chain=False)).select(*schemas.OFFLINE_KEY).distinct()
        rows = rows.join(have, schemas.OFFLINE_KEY, "left_anti")
    storage.write_offline_operators(rows, root)
    return storage.read_written_offline(spark, root, ts).where(_in_ranges(active, chain=False))
