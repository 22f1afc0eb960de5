"""Hourly summaries of block times, from which any window of whole hours is answered.

A summary holds a chain's block count, sum, maximum and a quantile sketch of one hour. Summaries
merge without losing the sketch's error bound, so windows of a day or a year cost a row
per hour. New blocks are added without reading stored ones again: an hour's summary
also keeps a 128-bit key of each of its blocks, which tells repeated ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions import timeutil
from chainlens.sources import storage
from chainlens.sources.tables import stored_blocks

# Sketch size: a rank is off by about 0.3% of all values (twice the default accuracy and more).
SKETCH_K = 1024
WINDOW_DAYS = 30
_SUMMARY = "chain string, hour timestamp, rows bigint, total_ms bigint, max_ms bigint, sketch binary, blocks array<binary>, version bigint"
_VALUES = ["rows", "total_ms", "max_ms", "sketch", "blocks"]


def read_summaries(spark: SparkSession, root: str, hours: Column | None = None) -> DataFrame:
    """The latest summary of each chain and hour under `root`; a condition on `hour` skips files of others."""
    if not storage.has_parquet(spark, root):
        return spark.createDataFrame([], _SUMMARY)
    rows = spark.read.schema(_SUMMARY).parquet(root)
    rows = rows if hours is None else rows.where(hours)
    latest = rows.groupBy("chain", "hour").agg(F.max("version").alias("version"))
    return rows.join(latest, ["chain", "hour", "version"]).select(*[c.split()[0] for c in _SUMMARY.split(", ")])


def add_block_times(bt: DataFrame, root: str) -> None:
    """Add block_times rows to the summaries under `root`; blocks that they already count change nothing.

    Only summaries from the first to the last hour of `bt` are read. Those of hours with new blocks are
    written anew, with a higher version.
    """
    spark = bt.sparkSession
    hour = timeutil.utc_hour_start(F.col("timestamp_utc")).alias("hour")
    key = F.unhex(F.md5("hash")).alias("block")
    new = stored_blocks(bt, ["timestamp_utc", "delta_since_parent_ms"]).select("chain", hour, key, F.col("delta_since_parent_ms").alias("ms"))
    low, high = new.agg(F.min("hour"), F.max("hour")).first()
    stored = read_summaries(spark, root, F.col("hour").between(F.lit(low), F.lit(high)))
    known = stored.select("chain", "hour", F.explode("blocks").alias("block"))
    fresh = new.join(known, ["chain", "hour", "block"], "left_anti").groupBy("chain", "hour").agg(
        F.count("*").alias("rows"), F.sum("ms").alias("total_ms"), F.max("ms").alias("max_ms"),
        F.kll_sketch_agg_bigint("ms", F.lit(SKETCH_K)).alias("sketch"), F.collect_list("block").alias("blocks"),
    )
    old = stored.select("chain", "hour", "version", *[F.col(c).alias(f"old_{c}") for c in _VALUES])
    both = fresh.join(old, ["chain", "hour"], "left")
    merged = both.select(
        "chain", "hour",
        *[(F.col(c) + F.coalesce(f"old_{c}", F.lit(0))).alias(c) for c in ("rows", "total_ms")],
        F.greatest("max_ms", "old_max_ms").alias("max_ms"),
        F.coalesce(F.kll_sketch_merge_bigint("sketch", "old_sketch"), "sketch").alias("sketch"),
        F.concat("blocks", F.coalesce("old_blocks", F.array().cast("array<binary>"))).alias("blocks"),
        (F.coalesce("version", F.lit(0)) + 1).alias("version"),
    )
    merged.sort("hour").write.mode("append").parquet(root)


def merged_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Block times per `keys` of any selection of summaries: count, approximate percentiles, mean and maximum."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.sum("total_ms").alias("total_ms"), F.max("max_ms").alias("max_ms"),
        F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_K)).alias("sketch"),
    )
    at = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double")
    return merged.select(
        *keys, "rows", at(0.5).alias("p50_ms"), at(0.9).alias("p90_ms"), at(0.99).alias("p99_ms"),
        (F.col("total_ms") / F.col("rows")).alias("mean_ms"), "max_ms",
    )


def trailing_block_times(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per chain and UTC day with blocks: block times over that day and the `days` - 1 before it.

    Hours are merged to days first, so a window joins at most `days` summaries.
    """
    day = timeutil.utc_date(F.col("hour")).alias("day")
    daily = summaries.groupBy("chain", day).agg(
        F.sum("rows").alias("rows"), F.sum("total_ms").alias("total_ms"), F.max("max_ms").alias("max_ms"),
        F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_K)).alias("sketch"),
    )
    ends = daily.select("chain", "day")
    # A day counts for the windows of the days after it.
    counted = daily.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    return merged_summaries(counted.join(ends, ["chain", "day"], "left_semi"), ["chain", "day"])
