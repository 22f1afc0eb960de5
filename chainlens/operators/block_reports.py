"""Reports over stored block_times: distributions, drift, jitter, outliers and checks.

Each report first keeps one copy per (chain, hash) (`stored_blocks`), carrying
only the columns it needs. Distributions are single `agg` calls whose partial
phase runs before the shuffle; the approximate percentiles are mergeable
sketches, the exact ones keep a value-to-count map whose size is the number of
distinct delta values, not of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions import timeutil
from chainlens.sources.tables import stored_blocks

QUANTILES = (0.5, 0.9, 0.99)
# Relative rank error of the approximate percentiles is 1 / accuracy.
APPROX_ACCURACY = 10_000


def distribution_columns(value: Column, exact: bool, with_min: bool = False) -> list[Column]:
    """Aggregates of a distribution: rows, [min_ms], p50/p90/p99, mean, sample stddev, max."""
    if exact:
        q = F.percentile(value, list(QUANTILES))
    else:
        q = F.percentile_approx(value, list(QUANTILES), APPROX_ACCURACY)
    cols = [F.count(F.lit(1)).alias("rows")]
    if with_min:
        cols.append(F.min(value).alias("min_ms"))
    cols += [
        q.alias("_q"),
        F.avg(value).alias("mean_ms"),
        F.stddev_samp(value).alias("stddev_ms"),
        F.max(value).alias("max_ms"),
    ]
    return cols


def _unpack(df: DataFrame, keys: list[str], with_min: bool = False) -> DataFrame:
    out = [*keys, "rows"]
    if with_min:
        out.append("min_ms")
    return df.select(
        *out,
        F.get("_q", 0).cast("double").alias("p50_ms"),
        F.get("_q", 1).cast("double").alias("p90_ms"),
        F.get("_q", 2).cast("double").alias("p99_ms"),
        "mean_ms",
        "stddev_ms",
        F.col("max_ms").cast("bigint").alias("max_ms"),
    )


def distribution(df: DataFrame, value: str, keys: list[str] | None = None, exact: bool = False,
                 with_min: bool = False) -> DataFrame:
    """Distribution of `value`, overall (one row, also for no input) or per `keys`."""
    keys = keys or []
    cols = distribution_columns(F.col(value), exact, with_min)
    agg = df.groupBy(*keys).agg(*cols) if keys else df.agg(*cols)
    return _unpack(agg, keys, with_min)


def filter_block_range(df: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Inclusive height bounds; a None bound is open. Literal bounds reach the Parquet scan."""
    if start is not None:
        df = df.where(F.col("block_number") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("block_number") <= F.lit(end))
    return df


def block_time_stats(
    bt: DataFrame,
    chain: str = schemas.CONSENSUS,
    start: int | None = None,
    end: int | None = None,
    exact: bool = False,
) -> DataFrame:
    """Distribution of one chain's block deltas within optional height bounds."""
    rows = filter_block_range(bt.where(F.col("chain") == F.lit(chain)), start, end)
    deltas = stored_blocks(rows, ["delta_since_parent_ms"])
    return distribution(deltas, "delta_since_parent_ms", exact=exact)


def windowed_percentiles(bt: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Per chain and tumbling window of `duration`: rows, approximate p50/p90/p99 and the maximum delta.

    Windows are aligned to the Unix epoch, so hours and days are UTC.
    """
    rows = stored_blocks(bt, ["timestamp_utc", "delta_since_parent_ms"]).withColumn(
        "window_start", F.window("timestamp_utc", duration).start
    )
    d = distribution(rows, "delta_since_parent_ms", ["chain", "window_start"], exact=False)
    return d.select("chain", "window_start", "rows", "p50_ms", "p90_ms", "p99_ms", "max_ms")


def rolling_jitter(bt: DataFrame, grain: str = "day", periods: int = 7) -> DataFrame:
    """Per chain and UTC day (or hour): rows, mean, sample deviation, and the mean over the last `periods` of them.

    The rolling mean is total delta over total rows of the `periods` calendar
    buckets ending at this one (empty buckets add nothing), from the per-bucket
    partial sums, so the window runs over one row per bucket, not over blocks.
    With grain "day" the bucket column is the date `day`; with "hour" it is the
    timestamp `hour`.
    """
    rows = stored_blocks(bt, ["timestamp_utc", "delta_since_parent_ms"])
    if grain == "day":
        bucket = timeutil.utc_date(F.col("timestamp_utc")).alias("day")
        index = F.unix_date("day")
    elif grain == "hour":
        bucket = timeutil.utc_hour_start(F.col("timestamp_utc")).alias("hour")
        index = F.floor(F.unix_seconds("hour") / F.lit(3600)).cast("bigint")
    else:
        raise ValueError("grain must be 'day' or 'hour'")
    daily = rows.groupBy("chain", bucket).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("delta_since_parent_ms").alias("mean_ms"),
        F.stddev_samp("delta_since_parent_ms").alias("stddev_ms"),
        F.sum("delta_since_parent_ms").alias("_total"),
    )
    w = Window.partitionBy("chain").orderBy(index).rangeBetween(-(periods - 1), 0)
    return daily.select(
        "chain",
        grain,
        "rows",
        "mean_ms",
        "stddev_ms",
        (F.sum("_total").over(w) / F.sum("rows").over(w)).alias("rolling_mean_ms"),
    )


def delta_outliers(bt: DataFrame, expected_ms: int = 6000, factor: float = 3) -> DataFrame:
    """Stored blocks whose delta exceeds expected_ms * factor, with delta / expected_ms."""
    rows = stored_blocks(bt, ["block_number", "timestamp_utc", "delta_since_parent_ms"])
    rows = rows.where(F.col("delta_since_parent_ms") > F.lit(expected_ms * factor))
    return rows.select(
        "chain",
        "block_number",
        "hash",
        "timestamp_utc",
        "delta_since_parent_ms",
        (F.col("delta_since_parent_ms") / F.lit(float(expected_ms))).alias("ratio"),
    )


def segment_comparison(bt: DataFrame) -> DataFrame:
    """Consensus delta distribution split by whether the block stored a segment header."""
    rows = stored_blocks(
        bt.where(F.col("chain") == F.lit(schemas.CONSENSUS)),
        ["contained_store_segment_headers", "delta_since_parent_ms"],
    )
    return distribution(rows, "delta_since_parent_ms", ["contained_store_segment_headers"], exact=True)


def validate_deltas(bt: DataFrame, expected_ms: int = 6000) -> DataFrame:
    """Per chain: rows, zero-or-negative deltas, mean delta against the target block time."""
    rows = stored_blocks(bt, ["delta_since_parent_ms"])
    return rows.groupBy("chain").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delta_since_parent_ms") <= 0).alias("nonpositive_deltas"),
        F.avg("delta_since_parent_ms").alias("mean_ms"),
    ).select(
        "chain",
        "rows",
        "nonpositive_deltas",
        "mean_ms",
        F.lit(expected_ms).cast("bigint").alias("target_ms"),
        (F.col("mean_ms") / F.lit(float(expected_ms))).alias("mean_over_target"),
    )


def bundle_count_histogram(bt: DataFrame) -> DataFrame:
    """Consensus blocks per bundle_count value, with their share of all consensus blocks.

    The total comes from the grouped counts (one row per distinct value), so the
    table is scanned once.
    """
    rows = stored_blocks(bt.where(F.col("chain") == F.lit(schemas.CONSENSUS)), ["bundle_count"])
    hist = rows.groupBy("bundle_count").agg(F.count(F.lit(1)).alias("blocks"))
    total = F.sum("blocks").over(Window.partitionBy())
    return hist.select(
        "bundle_count", "blocks", (F.col("blocks") * F.lit(100.0) / total).alias("pct_of_blocks")
    )


def preview_blocks(bt: DataFrame, n: int = 20) -> DataFrame:
    """A quick look at `n` stored rows, as stored."""
    return bt.select(*schemas.BLOCK_TIMES_COLUMNS).limit(n)
