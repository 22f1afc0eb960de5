"""What operator outages cost, and what they coincide with.

These reports build on the checked and flagged operator-epochs of the stake
model and on the stored offline events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions import timeutil
from chainlens.operators.stake import EPOCH_KEY, SLOT_PROBABILITY, TARGET_BLOCK_MS, epochs
from chainlens.sources.tables import stored_blocks, stored_offline


def domain_slowdown(
    checks: DataFrame, domain_epochs: DataFrame, s: float = SLOT_PROBABILITY, target_block_ms: float = TARGET_BLOCK_MS
) -> DataFrame:
    """Per domain epoch: modelled block time with every operator live, and with the flagged ones as they produced.

    `checks` are the operator-epochs of `stake.operator_epoch_checks`. A live
    operator carries a slot with chance min(1, b * share), a flagged one with
    min(1, submitted / slots). Times are null where no block would carry a bundle.
    """
    rows = checks.join(epochs(domain_epochs).select(*EPOCH_KEY, "slots", "b"), EPOCH_KEY)
    full = F.least(F.lit(1.0), F.col("b") * F.col("share"))
    live = F.when(F.col("flagged"), F.least(F.lit(1.0), F.try_divide("submitted_bundles", "slots"))).otherwise(full)
    per = rows.groupBy(*EPOCH_KEY).agg(
        F.count_if("flagged").alias("flagged_operators"),
        F.coalesce(F.sum(F.when(F.col("flagged"), F.col("share"))), F.lit(0.0)).alias("flagged_share"),
        (1 - F.product(1 - full)).alias("_full"),
        (1 - F.product(1 - live)).alias("_live"),
    )
    p_block = lambda p: F.col(p) / (F.lit(s) + F.lit(1 - s) * F.col(p))
    time = lambda p: F.when(F.col(p) != 0, F.lit(target_block_ms) / F.col(p))
    return (
        per.withColumn("full_p_block", p_block("_full"))
        .withColumn("live_p_block", p_block("_live"))
        .withColumn("full_domain_ms", time("full_p_block"))
        .withColumn("live_domain_ms", time("live_p_block"))
        .withColumn("slowdown_ms", F.col("live_domain_ms") - F.col("full_domain_ms"))
        .drop("_full", "_live")
    )


def joint_outages(checks: DataFrame) -> DataFrame:
    """Pairs of a domain's operators that were flagged in the same epoch, against what chance would give.

    Counts cover the epochs in which both were checked: flagged_a, flagged_b and
    flagged_both, expected_both = flagged_a * flagged_b / epochs if they failed
    independently, and lift = flagged_both / expected_both.

    Only operators that expect ten bundles or more are checked, so an epoch has
    at most a tenth as many of them as it expects bundles. Pairs start from the flagged
    ones; `checks` is read several times and should be a written table.
    """
    checked = checks.where("checked").select("domain_id", "epoch_index", "operator_id", "flagged")
    side = lambda rows, name: rows.select(
        "domain_id", "epoch_index", F.col("operator_id").alias(f"operator_{name}"), F.col("flagged").alias(f"_{name}")
    )
    flagged = checked.where("flagged")
    pairs = (
        side(flagged, "a").join(side(flagged, "b"), EPOCH_KEY).where("operator_a < operator_b")
        .select("domain_id", "operator_a", "operator_b").distinct()
    )
    both = pairs.join(side(checked, "a"), ["domain_id", "operator_a"]).join(
        side(checked, "b"), ["domain_id", "epoch_index", "operator_b"]
    )
    counts = both.groupBy("domain_id", "operator_a", "operator_b").agg(
        F.count("*").alias("epochs"),
        F.count_if("_a").alias("flagged_a"),
        F.count_if("_b").alias("flagged_b"),
        F.count_if(F.col("_a") & F.col("_b")).alias("flagged_both"),
    )
    return counts.withColumn("expected_both", F.col("flagged_a") * F.col("flagged_b") / F.col("epochs")).withColumn(
        "lift", F.col("flagged_both") / F.col("expected_both")
    )


def network_conditions(bt: DataFrame, off: DataFrame) -> DataFrame:
    """How hourly offline events go with consensus block times and bundle supply: one row per condition.

    Covers the UTC hours that hold consensus blocks. The means compare hours
    with and without events; correlation is Pearson's with the number of
    events, null below two hours or where either side is constant.
    """
    conditions = ["mean_delta_ms", "max_delta_ms", "bundles_per_block"]
    blocks = stored_blocks(
        bt.where(F.col("chain") == F.lit(schemas.CONSENSUS)), ["timestamp_utc", "delta_since_parent_ms", "bundle_count"]
    )
    hours = blocks.groupBy(timeutil.utc_hour_start(F.col("timestamp_utc")).alias("hour")).agg(
        F.avg("delta_since_parent_ms").alias("mean_delta_ms"),
        F.max("delta_since_parent_ms").cast("double").alias("max_delta_ms"),
        F.avg(F.coalesce("bundle_count", F.lit(0))).alias("bundles_per_block"),
    )
    events = stored_offline(off, ["timestamp_utc"]).groupBy(
        timeutil.utc_hour_start(F.col("timestamp_utc")).alias("hour")
    ).agg(F.count("*").alias("_events"))
    rows = hours.join(events, "hour", "left").withColumn("events", F.coalesce("_events", F.lit(0)).cast("double"))

    def row(name: str) -> Column:
        varies = (F.min(name) < F.max(name)) & (F.min("events") < F.max("events"))
        return F.struct(
            F.lit(name).alias("condition"),
            F.count(name).alias("hours"),
            F.avg(F.when(F.col("events") > 0, F.col(name))).alias("mean_with_events"),
            F.avg(F.when(F.col("events") == 0, F.col(name))).alias("mean_without_events"),
            F.when(varies, F.corr(name, "events")).alias("correlation"),
        )

    return rows.agg(F.array(*map(row, conditions)).alias("rows")).select(F.inline("rows"))
