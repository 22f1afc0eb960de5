"""Rewrite a stored dataset once per key, with each row under its own UTC date.

Earlier ingests appended overlapping batches (repeated and re-ingested rows)
and filed whole batches under their first row's date. Compaction keeps the
earliest written copy of each key, re-derives `date` from `timestamp_ms`, and
writes a complete new dataset into a staging folder. Only then is it moved into
place; a dataset already at the target is moved aside to `<target>.replaced-<ms>`
first, never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions import timeutil
from chainlens.sources import storage
from chainlens.sources.tables import keep_first


def compacted_block_times(bt: DataFrame) -> DataFrame:
    """block_times once per (chain, hash), earliest copy, date = UTC date of timestamp_ms."""
    one = keep_first(bt.select(*schemas.BLOCK_TIMES_COLUMNS), ["chain", "hash"], ["ingestion_ts_ms"])
    return one.withColumn("date", timeutil.utc_date_of_ms(F.col("timestamp_ms"))).select(
        *schemas.BLOCK_TIMES_COLUMNS
    )


def compacted_offline(off: DataFrame) -> DataFrame:
    """offline_operators once per event key, earliest copy, date = UTC date of timestamp_ms."""
    one = keep_first(
        off.select(*schemas.OFFLINE_OPERATORS_COLUMNS), schemas.OFFLINE_KEY, ["ingestion_ts_ms"]
    )
    return one.withColumn("date", timeutil.utc_date_of_ms(F.col("timestamp_ms"))).select(
        *schemas.OFFLINE_OPERATORS_COLUMNS
    )


def _publish(spark: SparkSession, staging: str, target: str) -> str | None:
    replaced = None
    if storage.path_exists(spark, target):
        replaced = f"{target}.replaced-{storage.now_ms()}"
        storage.rename(spark, target, replaced)
    storage.rename(spark, staging, target)
    return replaced


def compact_block_times(spark: SparkSession, bt: DataFrame, target: str) -> DataFrame:
    """Write the compacted block_times to `target` (may be the source's own root) and return it."""
    staging = f"{target}.staging-{storage.now_ms()}"
    storage.write_block_times(compacted_block_times(bt), staging, mode="errorifexists")
    _publish(spark, staging, target)
    return spark.read.schema(schemas.BLOCK_TIMES).parquet(target).select(*schemas.BLOCK_TIMES_COLUMNS)


def compact_offline_operators(spark: SparkSession, off: DataFrame, target: str) -> DataFrame:
    """Write the compacted offline_operators to `target` and return it."""
    staging = f"{target}.staging-{storage.now_ms()}"
    storage.write_offline_operators(compacted_offline(off), staging, mode="errorifexists")
    _publish(spark, staging, target)
    return spark.read.schema(schemas.OFFLINE_OPERATORS).parquet(target).select(
        *schemas.OFFLINE_OPERATORS_COLUMNS
    )
