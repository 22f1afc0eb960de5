"""Reports over the indexed bundles: observation lag, production against stake, agreement with the chain.

Bundles are counted once per bundle hash (the smallest copy, as in the stake
model). The reports aggregate with a partial phase, so an operator or a
domain holding a large share of all bundles collapses map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions import extract, timeutil
from chainlens.operators import stake
from chainlens.operators.blocks import resolve_timestamps
from chainlens.sources.tables import keep_first

LATE_MS = 3_600_000


def consensus_times(raw: DataFrame) -> DataFrame:
    """Resolved time of each consensus height holding exactly one distinct landed hash."""
    ts = resolve_timestamps(raw.where(F.col("chain") == F.lit(schemas.CONSENSUS)))
    return (
        ts.groupBy("block_number")
        .agg(F.count_distinct("hash").alias("_n"), F.min("timestamp_ms").alias("block_ts_ms"))
        .where(F.col("_n") == 1)
        .select("block_number", "block_ts_ms")
    )


def late_bundle_observations(bundles: DataFrame, raw: DataFrame, late_ms: int = LATE_MS) -> DataFrame:
    """Per domain and UTC day of the consensus block: how long after the block the indexer saw its bundles.

    lag = observed_at - block time, in ms. Bundles whose height is not landed
    (or is conflicted) drop out. Exact percentiles; `late` counts lags above `late_ms`.
    """
    b = keep_first(bundles.select("bundle_hash", "block_number", "domain_id", "observed_at"), ["bundle_hash"])
    j = b.join(consensus_times(raw), "block_number", "inner")
    lag = (F.unix_micros("observed_at") / F.lit(1000) - F.col("block_ts_ms")).cast("bigint")
    rows = j.select(
        "domain_id", timeutil.utc_date_of_ms(F.col("block_ts_ms")).alias("day"), lag.alias("lag_ms")
    )
    q = F.percentile("lag_ms", [0.5, 0.9])
    return rows.groupBy("domain_id", "day").agg(
        F.count(F.lit(1)).alias("bundles"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.get(q, 0).alias("p50_lag_ms"),
        F.get(q, 1).alias("p90_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(F.col("lag_ms") > F.lit(late_ms)).alias("late_bundles"),
    )


def operator_share_drift(bundles: DataFrame, operator_stakes: DataFrame, domain_epochs: DataFrame) -> DataFrame:
    """Per operator-epoch: stake share, share of the epoch's bundles, and their ratio.

    A ratio well below 1 in many epochs marks an operator that under-produces
    without ever falling below the detection bound.
    """
    sh = stake.shares(operator_stakes, domain_epochs).select(*stake.OPERATOR_EPOCH_KEY, "share")
    sub = stake.submitted_counts(bundles, domain_epochs)
    totals = sub.groupBy(*stake.EPOCH_KEY).agg(F.sum("submitted_bundles").alias("_epoch_bundles"))
    j = sh.join(sub, stake.OPERATOR_EPOCH_KEY, "left").join(totals, stake.EPOCH_KEY, "left")
    n = F.coalesce(F.col("submitted_bundles"), F.lit(0)).cast("bigint")
    bundle_share = F.when(F.col("_epoch_bundles") > 0, n / F.col("_epoch_bundles"))
    return j.select(
        *stake.OPERATOR_EPOCH_KEY,
        F.col("share").alias("stake_share"),
        n.alias("submitted_bundles"),
        bundle_share.alias("bundle_share"),
        F.when(F.col("share") > 0, bundle_share / F.col("share")).alias("share_ratio"),
    )


def epoch_production_summary(bundles: DataFrame, operator_stakes: DataFrame, domain_epochs: DataFrame) -> DataFrame:
    """Per domain epoch with stakes: expected bundles (slots x b) against those observed, and the verdicts.

    expected_bundles is the epoch's slots times its bundle slot probability;
    observed_bundles counts its distinct bundles from staked operators;
    operators, checked and flagged count its operator-epochs.
    """
    checks = stake.operator_epoch_checks(bundles, operator_stakes, domain_epochs)
    per = checks.groupBy(*stake.EPOCH_KEY).agg(
        F.count(F.lit(1)).alias("operators"),
        F.sum("submitted_bundles").cast("bigint").alias("observed_bundles"),
        F.count_if("checked").alias("checked"),
        F.count_if("flagged").alias("flagged"),
    )
    ep = stake.epochs(domain_epochs).select(
        *stake.EPOCH_KEY, (F.col("slots") * F.col("b")).alias("expected_bundles")
    )
    out = per.join(ep, stake.EPOCH_KEY, "inner")
    return out.select(
        *stake.EPOCH_KEY,
        "expected_bundles",
        "observed_bundles",
        F.when(F.col("expected_bundles") > 0, F.col("observed_bundles") / F.col("expected_bundles")).alias(
            "observed_over_expected"
        ),
        "operators",
        "checked",
        "flagged",
    )


def reconcile_bundle_index(raw: DataFrame, bundles: DataFrame) -> DataFrame:
    """Every bundle that the chain recorded or the index holds, and on which side it stands.

    A bundle is its hash, height, domain and operator; case of hex digits is
    ignored. Only heights with one landed consensus block count. hash_on_both
    tells a bundle that the sides record differently from one that is missing.

    Both sides meet in one grouping by height, where a group is a block's bundles.
    """
    entry = "struct<bundle_hash: string, domain_id: bigint, operator_id: bigint>"
    stored = F.transform(
        extract.event_filter(extract.BUNDLE_STORED),
        lambda e: F.struct(
            F.lower(F.get_json_object(e["data"], "$[1]")).alias("bundle_hash"),
            extract.json_long(e["data"], "$[0]").alias("domain_id"),
            extract.json_long(e["data"], "$[2]").alias("operator_id"),
        ),
    )
    chain = raw.where(F.col("chain") == F.lit(schemas.CONSENSUS)).select(
        "block_number", F.lower("hash").alias("hash"), stored.cast(f"array<{entry}>").alias("stored"),
        F.lit(None).cast(entry).alias("indexed"),
    )
    index = bundles.select(
        "block_number", F.lit(None).cast("string").alias("hash"), F.lit(None).cast(f"array<{entry}>").alias("stored"),
        F.struct(F.lower("bundle_hash").alias("bundle_hash"), "domain_id", "operator_id").cast(entry).alias("indexed"),
    )
    heights = chain.unionByName(index).groupBy("block_number").agg(
        F.min("hash").alias("first"), F.max("hash").alias("last"),
        F.array_distinct(F.flatten(F.collect_set("stored"))).alias("stored"), F.collect_set("indexed").alias("indexed"),
    ).where("first = last")
    rows = heights.select("block_number", "stored", "indexed", F.explode(F.array_union("stored", "indexed")).alias("b")).select(
        "b.bundle_hash", "block_number", "b.domain_id", "b.operator_id",
        F.array_contains("stored", F.col("b")).alias("on_chain"), F.array_contains("indexed", F.col("b")).alias("in_index"),
    )
    same_hash = Window.partitionBy("bundle_hash")
    return rows.withColumn("hash_on_both", F.max("on_chain").over(same_hash) & F.max("in_index").over(same_hash))
