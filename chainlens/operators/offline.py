"""Operator-offline and epoch-completion events read out of raw consensus blocks.

Both event kinds sit in the same block row, so the epoch of an offline event is
looked up inside the row (`filter` over the block's epoch events) before
anything is exploded: no join, and no shuffle except the de-duplication of
narrow per-block records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions import extract, numeric, timeutil


def consensus_event_blocks(raw: DataFrame, distinct: bool = True, timed: bool = True) -> DataFrame:
    """Consensus blocks with their epoch events, offline events and resolved time.

    Once per hash unless `distinct=False` (for callers that group by height).
    With `timed=False` the time is null, and the wide extrinsics are not read.
    """
    blocks = raw.where(F.col("chain") == F.lit(schemas.CONSENSUS)).select(
        "block_number",
        "hash",
        (extract.resolved_timestamp() if timed else F.lit(None).cast("bigint")).alias("timestamp_ms"),
        extract.epoch_events().alias("epochs"),
        extract.offline_events().alias("offlines"),
    )
    return blocks.dropDuplicates(["hash"]) if distinct else blocks


def epoch_transition_blocks(raw: DataFrame) -> DataFrame:
    """Consensus blocks in which some domain completed an epoch, with event counts."""
    blocks = raw.where(
        (F.col("chain") == F.lit(schemas.CONSENSUS))
        & extract.has_event(extract.DOMAIN_EPOCH_COMPLETED)
    ).select(
        "block_number",
        "hash",
        extract.event_count(extract.DOMAIN_EPOCH_COMPLETED).alias("epoch_events"),
        extract.event_count(extract.OPERATOR_OFFLINE).alias("offline_events"),
    )
    return blocks.dropDuplicates(["hash"])


def epoch_events(raw: DataFrame) -> DataFrame:
    """One row per domain-epoch-completed event, with its position in the block."""
    blocks = raw.where(
        (F.col("chain") == F.lit(schemas.CONSENSUS))
        & extract.has_event(extract.DOMAIN_EPOCH_COMPLETED)
    ).select("block_number", "hash", extract.epoch_events().alias("epochs")).dropDuplicates(["hash"])
    return blocks.select(
        "block_number", F.col("hash").alias("block_hash"), F.explode("epochs").alias("e")
    ).select(
        "block_number",
        "block_hash",
        F.col("e.event_index").cast("int").alias("event_index"),
        F.col("e.domain_id").alias("domain_id"),
        F.col("e.epoch_index").alias("epoch_index"),
    )


def offline_events(raw: DataFrame) -> DataFrame:
    """One row per operator-offline event of any consensus block."""
    blocks = raw.where(
        (F.col("chain") == F.lit(schemas.CONSENSUS)) & extract.has_event(extract.OPERATOR_OFFLINE)
    ).select("block_number", "hash", extract.offline_events().alias("offlines")).dropDuplicates(["hash"])
    return blocks.select(
        "block_number", F.col("hash").alias("block_hash"), F.explode("offlines").alias("o")
    ).select(
        "block_number",
        "block_hash",
        F.col("o.event_index").cast("int").alias("event_index"),
        "o.operator_id",
        "o.domain_id",
        "o.submitted_bundles",
        "o.expected_bundles",
        "o.min_required_bundles",
    )


def ingest_summary(raw: DataFrame) -> DataFrame:
    """Epoch blocks, epoch events, offline events in epoch blocks and offline events elsewhere."""
    blocks = (
        raw.where(F.col("chain") == F.lit(schemas.CONSENSUS))
        .select(
            "hash",
            extract.event_count(extract.DOMAIN_EPOCH_COMPLETED).alias("n_epoch"),
            extract.event_count(extract.OPERATOR_OFFLINE).alias("n_offline"),
        )
        .dropDuplicates(["hash"])
    )
    is_epoch = F.col("n_epoch") > 0
    return blocks.agg(
        F.count_if(is_epoch).alias("epoch_blocks"),
        F.coalesce(F.sum("n_epoch"), F.lit(0)).cast("bigint").alias("epoch_events"),
        F.coalesce(F.sum(F.when(is_epoch, F.col("n_offline"))), F.lit(0)).cast("bigint").alias(
            "offline_events"
        ),
        F.coalesce(F.sum(F.when(~is_epoch, F.col("n_offline"))), F.lit(0)).cast("bigint").alias(
            "dropped_offline_events"
        ),
    )


def offline_events_with_epoch(blocks: DataFrame) -> DataFrame:
    """One row per offline event of the epoch blocks among `blocks`, as struct `o` with its epoch_index."""
    return blocks.where(F.size("epochs") > 0).select(
        "block_number",
        "hash",
        "timestamp_ms",
        F.explode(
            F.transform(
                "offlines",
                lambda o: F.struct(
                    o["event_index"].alias("event_index"),
                    o["operator_id"].alias("operator_id"),
                    o["domain_id"].alias("domain_id"),
                    o["submitted_bundles"].alias("submitted_bundles"),
                    o["expected_bundles"].alias("expected_bundles"),
                    o["min_required_bundles"].alias("min_required_bundles"),
                    F.coalesce(
                        F.get(
                            F.filter("epochs", lambda e: e["domain_id"] == o["domain_id"]), 0
                        )["epoch_index"],
                        F.lit(0).cast("bigint"),
                    ).alias("epoch_index"),
                ),
            )
        ).alias("o"),
    )


def offline_rows_from_events(events: DataFrame, ingestion_ts_ms) -> DataFrame:
    """offline_operators rows of offline events with their epoch and block time.

    `events` are those of `offline_events_with_epoch`, which gives each event the
    epoch of the block's first epoch event of the same domain, else 0.
    shortfall = required - submitted, unclamped; shortfall_pct
    is shortfall / expected * 100 at 2 decimals, ties away from zero, 0 when
    expected is 0.
    """
    shortfall = F.col("o.min_required_bundles") - F.col("o.submitted_bundles")
    ts_utc = timeutil.timestamp_of_ms(F.col("timestamp_ms"))
    return events.select(
        "block_number",
        F.col("hash").alias("block_hash"),
        "timestamp_ms",
        ts_utc.alias("timestamp_utc"),
        F.col("o.domain_id").alias("domain_id"),
        F.col("o.epoch_index").alias("epoch_index"),
        F.col("o.operator_id").alias("operator_id"),
        F.col("o.submitted_bundles").alias("submitted_bundles"),
        F.col("o.expected_bundles").alias("expected_bundles"),
        F.col("o.min_required_bundles").alias("min_required_bundles"),
        shortfall.alias("shortfall"),
        numeric.percent_2dp(shortfall, F.col("o.expected_bundles")).alias("shortfall_pct"),
        F.lit(ingestion_ts_ms).cast("bigint").alias("ingestion_ts_ms"),
        timeutil.utc_date_of_ms(F.col("timestamp_ms")).alias("date"),
    )
