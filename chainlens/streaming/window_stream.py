"""Hourly block-time windows over block_times read as a stream.

Each micro-batch appends its narrow rows to a table in folders of chain and UTC hour,
recomputes the windows it touched from there, and appends them with the
number of the batch; a window's last version counts. So rows may arrive in any order, and a late
row corrects its window.

Every chain has its own watermark, its newest row's time less a delay. It
settles when a window is first reported, and rows behind it are counted as late.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.sources import storage
from chainlens.sources.tables import stored_blocks
from chainlens.streaming.block_times_stream import ROTATE_SECONDS

WATERMARK_DELAY = datetime.timedelta(hours=1)
_HOUR_MS = 3_600_000
_ROWS = "chain string, hash string, timestamp_ms bigint, delta_since_parent_ms bigint, ingestion_ts_ms bigint, hour bigint"
_WINDOWS = (
    "chain string, hour bigint, rows bigint, mean_ms double, max_ms bigint, newest_ms bigint, late bigint, version bigint"
)


def _batch_writer(spark: SparkSession, out_root: str, delay: datetime.timedelta):
    newest: dict[str, int] | None = None  # the newest row's time of each chain

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal newest
        if newest is None:
            before = _versions(spark, out_root).where(F.col("version") < batch_id)
            newest = dict(before.groupBy("chain").agg(F.max("newest_ms")).collect())
        time = F.unix_millis("timestamp_utc")
        new = batch.select(
            "chain", "hash", time.alias("timestamp_ms"), "delta_since_parent_ms", "ingestion_ts_ms",
            F.floor(time / F.lit(_HOUR_MS)).cast("bigint").alias("hour"),
        ).persist()
        try:
            behind = F.lit(False)
            for chain, ms in newest.items():
                behind |= (F.col("chain") == F.lit(chain)) & (F.col("timestamp_ms") < F.lit(ms - _ms(delay)))
            touched = new.groupBy("chain", "hour").agg(F.count_if(behind).alias("late"), F.max("timestamp_ms").alias("ms"))
            hours = touched.collect()  # one row for each window
            if not hours:
                return
            new.repartition("chain", "hour").write.mode("append").partitionBy("chain", "hour").parquet(f"{out_root}/rows")
            held = storage.read_folders(spark, f"{out_root}/rows", _ROWS, "hour", {r.hour for r in hours})
            windows = stored_blocks(held, ["hour", "timestamp_ms", "delta_since_parent_ms"]).groupBy("chain", "hour").agg(
                F.count("*").alias("rows"),
                F.avg("delta_since_parent_ms").alias("mean_ms"),
                F.max("delta_since_parent_ms").alias("max_ms"),
                F.max("timestamp_ms").alias("newest_ms"),
            )
            windows = windows.join(touched.drop("ms"), ["chain", "hour"]).withColumn("version", F.lit(batch_id).cast("bigint"))
            windows.write.mode("append").parquet(f"{out_root}/windows")
            for r in hours:
                newest[r.chain] = max(r.ms, newest.get(r.chain, r.ms))
        finally:
            new.unpersist()

    return write_batch


def _ms(delay: datetime.timedelta) -> int:
    return int(delay.total_seconds() * 1000)


def stream_block_time_windows(
    spark: SparkSession,
    block_times_path: str,
    out_root: str,
    checkpoint: str,
    available_now: bool = False,
    delay: datetime.timedelta = WATERMARK_DELAY,
    rotate_seconds: int = ROTATE_SECONDS,
):
    """Start the job that keeps hourly windows over block_times; returns the StreamingQuery.

    With `available_now` it consumes what is stored and stops. Read the windows with `read_windows`.
    """
    source = spark.readStream.schema(schemas.BLOCK_TIMES).parquet(block_times_path)
    source = source.withWatermark("timestamp_utc", f"{int(delay.total_seconds())} seconds")
    writer = source.writeStream.foreachBatch(_batch_writer(spark, out_root, delay)).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{rotate_seconds} seconds"}
    return writer.trigger(**trigger).start()


def _versions(spark: SparkSession, out_root: str) -> DataFrame:
    if not storage.has_parquet(spark, f"{out_root}/windows"):
        return spark.createDataFrame([], _WINDOWS)
    return spark.read.schema(_WINDOWS).parquet(f"{out_root}/windows")


def read_windows(
    spark: SparkSession, out_root: str, open_too: bool = False, delay: datetime.timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Per chain and UTC hour: rows, mean_ms and max_ms of the block delta, in the last version.

    Windows that the chain's watermark has not passed are reported only with
    `open_too`, as after a bounded run.
    """
    fields = ["rows", "mean_ms", "max_ms", "newest_ms"]
    last = _versions(spark, out_root).groupBy("chain", "hour").agg(F.max_by(F.struct(*fields), "version").alias("w"))
    windows = last.select("chain", "hour", "w.*")
    if not open_too:
        tips = windows.groupBy("chain").agg(F.max("newest_ms").alias("_tip"))  # one row per chain
        windows = windows.join(F.broadcast(tips), "chain").where((F.col("hour") + 1) * _HOUR_MS <= F.col("_tip") - _ms(delay))
    start = F.timestamp_millis(F.col("hour") * _HOUR_MS).alias("window_start")
    return windows.select("chain", start, "rows", "mean_ms", "max_ms")


def late_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """Per chain, the rows that arrived behind its watermark (and corrected their windows)."""
    versions = _versions(spark, out_root).groupBy("chain", "hour", "version").agg(F.max("late").alias("late"))
    return versions.groupBy("chain").agg(F.sum("late").alias("late_rows"))
