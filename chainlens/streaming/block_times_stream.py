"""Tails landed raw blocks into block_times.

Landed raw files are read as a stream under the declared schema. Each
micro-batch (`foreachBatch`)

1. appends its narrow block records to the job's landed-blocks table, with the
   number of the batch, in folders of BUCKET heights (of more, if it spans very many);
2. reads back only the heights it touched and their neighbours;
3. lists touched heights that now hold several blocks under `_conflicts` in the output root:
   rows at these heights and right above them are withdrawn;
4. appends the rows that this batch completed: those whose block or parent landed first in it.

So a batch costs the same whatever has landed before, and a block may land in
any order: `read_streamed_block_times` gives what a backfill of all landed
blocks would. A batch replayed after a stop finds its own records again and
leaves out rows that it had already written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators import blocks as block_ops
from chainlens.plans.backfill import block_time_rows
from chainlens.sources import storage

ROTATE_SECONDS = 60
# Heights per folder of the landed-blocks table (about 3 hours of consensus blocks).
BUCKET = 2_000
# A batch that touches more than FOLDERS such folders, as when a long history is caught up, writes to folders WIDE times as wide.
FOLDERS, WIDE = 500, 64
_KEY = ["chain", "block_number"]
_CONFLICTS = "_conflicts/heights"  # in the output root, where readers of the rows pass it over


def _and_next(heights: DataFrame, first: int = 0) -> DataFrame:
    """The heights `first` to 1 above each of `heights`, once."""
    around = F.sequence(F.col("block_number") + first, F.col("block_number") + 1)
    return heights.select("chain", F.explode(around).alias("block_number")).distinct()


def _batch_writer(
    spark: SparkSession,
    out_root: str,
    state_root: str,
    max_rows: int,
    append: Callable[[DataFrame, int], None] | None = None,
    written: Callable[[], DataFrame | None] | None = None,
) -> Callable[[DataFrame, int], dict[str, int]]:
    """The work on one batch, which returns the highest height of each chain in it.

    `append` stores its rows and `written` reads all stored ones, by default as plain files in `out_root`.
    """
    append = append or (lambda rows, _: storage.write_block_times(rows, out_root, max_rows))
    written = written or (lambda: storage.read_all_block_times(spark, out_root) if storage.has_parquet(spark, out_root) else None)
    bucket = lambda heights: F.floor(F.col("block_number") / F.lit(heights)).cast("bigint")
    landed_roots = {1: f"{state_root}/landed", WIDE: f"{state_root}/landed_wide"}
    may_repeat = True  # only the first batch after a start can be one that ran before

    def write_batch(batch: DataFrame, batch_id: int) -> dict[str, int]:
        nonlocal may_repeat
        # Kept for the batch only; recomputed from the landed files if an executor is lost.
        new = block_ops.block_records(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            touched = new.select(*_KEY).distinct()
            # One row for each BUCKET heights that the batch touches.
            buckets = _and_next(touched, -1).groupBy("chain", bucket(BUCKET).alias("b")).agg(F.max("block_number").alias("next")).collect()
            if not buckets:
                return {}
            width = 1 if len(buckets) <= FOLDERS else WIDE
            # One task, and so one file, for each folder.
            placed = new.withColumn("height_bucket", bucket(width * BUCKET)).repartition("chain", "height_bucket")
            placed.write.mode("append").partitionBy("chain", "height_bucket").parquet(landed_roots[width])
            landed = [
                storage.read_folders(spark, folder, new.schema, "height_bucket", {r.b // w for r in buckets})
                for w, folder in landed_roots.items()
                if storage.path_exists(spark, folder)
            ]
            near = reduce(DataFrame.union, landed).join(_and_next(touched, -1), _KEY, "left_semi").persist()
            try:
                _write_changes(near, touched, batch_id)
            finally:
                near.unpersist()
            may_repeat = False
            tips: dict[str, int] = {}
            for r in buckets:
                tips[r.chain] = max(r.next - 1, tips.get(r.chain, 0))
            return tips
        finally:
            new.unpersist()

    def _write_changes(near: DataFrame, touched: DataFrame, batch_id: int) -> None:
        heights = near.groupBy(*_KEY).agg(F.min("hash").alias("first"), F.max("hash").alias("last"))
        conflicts = heights.where("first < last").join(touched, _KEY, "left_semi").select(*_KEY)
        if not conflicts.isEmpty():
            conflicts.write.mode("append").parquet(f"{out_root}/{_CONFLICTS}")
        fresh = near.groupBy(*_KEY, "hash").agg(F.min("batch_id").alias("since")).where(F.col("since") == batch_id)
        linked = block_ops.linked_blocks(near.drop("batch_id")).join(_and_next(fresh), _KEY, "left_semi")
        rows = block_time_rows(linked, storage.now_ms())
        if may_repeat and (known := written()) is not None:
            rows = rows.join(known.select(*_KEY), _KEY, "left_anti")
        append(rows, batch_id)

    return write_batch


def stream_block_times(
    spark: SparkSession,
    raw_path: str,
    out_root: str,
    checkpoint: str,
    state_root: str | None = None,
    available_now: bool = False,
    rotate_seconds: int = ROTATE_SECONDS,
    max_rows: int = storage.MAX_ROWS_PER_FILE,
):
    """Start the tailing job; returns the StreamingQuery.

    With `available_now` it consumes what has landed and stops; otherwise a
    micro-batch runs every `rotate_seconds`, and files hold at most `max_rows`
    rows, so output rotates by rows or time. Read the output with `read_streamed_block_times`.
    """
    state_root = state_root or f"{checkpoint.rstrip('/')}_landed"
    source = spark.readStream.schema(schemas.RAW_BLOCKS).parquet(raw_path)
    write = _batch_writer(spark, out_root, state_root, max_rows)
    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{rotate_seconds} seconds"}
    return writer.trigger(**trigger).start()


def without_withdrawn(spark: SparkSession, rows: DataFrame, out_root: str) -> DataFrame:
    """`rows` without those at, or right above, heights that turned out to hold several blocks."""
    if not storage.has_parquet(spark, f"{out_root}/{_CONFLICTS}"):
        return rows
    conflicts = spark.read.schema("chain string, block_number bigint").parquet(f"{out_root}/{_CONFLICTS}")
    return rows.join(_and_next(conflicts), _KEY, "left_anti")


def read_streamed_block_times(spark: SparkSession, out_root: str, hold_back: int = 0) -> DataFrame:
    """The stream's rows without those that a late sibling invalidated.

    With `hold_back` = K the newest K heights below each chain's highest row are
    left out, as a sibling may still land there.
    """
    rows = without_withdrawn(spark, storage.read_all_block_times(spark, out_root), out_root)
    if hold_back:
        tips = rows.groupBy("chain").agg(F.max("block_number").alias("_tip"))  # one row per chain
        rows = rows.join(F.broadcast(tips), "chain").where(F.col("block_number") <= F.col("_tip") - hold_back)
    return rows.select(*schemas.BLOCK_TIMES_COLUMNS)
