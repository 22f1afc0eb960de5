"""The confirmed height range each backfill run scans.

Per chain, the tip is the highest landed height and `end = tip - k`: blocks
above it are not yet final. A run resumes after the highest stored height;
with nothing stored, block_times starts `lookback` blocks behind the end and
offline_operators starts at height 1. A start above the end means nothing to do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas

CONFIRMATION_DEPTH = 64
LOOKBACK_BLOCKS = 5000

# Which stored dataset each ingest job feeds, and the chains it covers.
JOB_CHAINS = [
    ("block_times", schemas.CONSENSUS),
    ("block_times", schemas.EVM),
    ("offline_operators", schemas.CONSENSUS),
]


@dataclass(frozen=True)
class HeightRange:
    chain: str
    tip: int | None
    start: int | None
    end: int | None

    @property
    def empty(self) -> bool:
        return self.start is None or self.end is None or self.start > self.end


def height_maxima(
    raw: DataFrame, block_times: DataFrame | None, offline_operators: DataFrame | None
) -> DataFrame:
    """One row per chain: highest landed, stored block_times and stored offline height.

    The three inputs are unioned as narrow (chain, height) rows and reduced by one
    aggregate, so a single job with a partial phase scans all of them.
    """
    parts = [raw.select("chain", F.col("block_number").alias("_raw"),
                        F.lit(None).cast("bigint").alias("_bt"), F.lit(None).cast("bigint").alias("_off"))]
    if block_times is not None:
        parts.append(block_times.select("chain", F.lit(None).cast("bigint").alias("_raw"),
                                        F.col("block_number").alias("_bt"), F.lit(None).cast("bigint").alias("_off")))
    if offline_operators is not None:
        parts.append(offline_operators.select(F.lit(schemas.CONSENSUS).alias("chain"),
                                              F.lit(None).cast("bigint").alias("_raw"),
                                              F.lit(None).cast("bigint").alias("_bt"),
                                              F.col("block_number").alias("_off")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("chain").agg(
        F.max("_raw").alias("tip_height"), F.max("_bt").alias("_bt_max"), F.max("_off").alias("_off_max")
    )


def confirmed_range(
    spark: SparkSession,
    raw: DataFrame,
    block_times: DataFrame | None,
    offline_operators: DataFrame | None,
    k: int = CONFIRMATION_DEPTH,
    lookback: int = LOOKBACK_BLOCKS,
) -> DataFrame:
    """Per ingest job and chain: tip, end, stored maximum and the start of the next run."""
    jobs = spark.createDataFrame(JOB_CHAINS, "job string, chain string")
    # One row per chain: the broadcast is bounded by the number of chains.
    t = jobs.join(F.broadcast(height_maxima(raw, block_times, offline_operators)), "chain", "left")
    end = F.col("tip_height") - F.lit(k)
    stored = F.when(F.col("job") == "block_times", F.col("_bt_max")).otherwise(F.col("_off_max"))
    default_start = F.when(
        F.col("job") == "block_times", F.greatest(F.lit(1).cast("bigint"), end - F.lit(lookback))
    ).otherwise(F.lit(1).cast("bigint"))
    return t.select(
        "job",
        "chain",
        "tip_height",
        end.alias("end_height"),
        stored.alias("stored_max_height"),
        F.coalesce(stored + 1, default_start).alias("start_height"),
    )


def resolve_ranges(
    maxima: dict[str, tuple[int | None, int | None]],
    chains: list[str],
    k: int = CONFIRMATION_DEPTH,
    start: int | None = None,
    end: int | None = None,
    default_start=None,
) -> dict[str, HeightRange]:
    """Height range per chain for one run, as driver-side literals.

    `maxima` maps a chain to (highest landed height, highest stored height). An
    explicit `end` bypasses the confirmation depth; an explicit `start`
    disables resuming. `default_start(end)` gives the start when nothing is stored.
    """
    out = {}
    for chain in chains:
        tip, stored = maxima.get(chain, (None, None))
        e = end if end is not None else (None if tip is None else tip - k)
        if start is not None:
            s = start
        elif stored is not None:
            s = stored + 1
        else:
            s = None if e is None else default_start(e)
        out[chain] = HeightRange(chain, tip, s, e)
    return out


def near_heights(heights: DataFrame, parts: int = 32) -> Column:
    """A condition on chain and block_number that holds at all `heights`, made of literals that reach the scan.

    Each chain's span is cut into `parts` equal parts, and each gives the range from its lowest to its highest
    height. So few rows reach the driver however many heights there are, and files and
    row groups between scattered heights are skipped. Heights within the ranges need a join to be told apart.
    """
    span = heights.groupBy("chain").agg(F.min("block_number").alias("_low"), F.max("block_number").alias("_high"))
    part = F.floor((F.col("block_number") - F.col("_low")) * parts / (F.col("_high") - F.col("_low") + 1))
    ranges = heights.join(F.broadcast(span), "chain").groupBy("chain", part).agg(F.min("block_number").alias("low"), F.max("block_number").alias("high"))
    inside = F.lit(False)
    for r in ranges.collect():
        inside = inside | ((F.col("chain") == F.lit(r.chain)) & F.col("block_number").between(F.lit(r.low), F.lit(r.high)))
    return inside
