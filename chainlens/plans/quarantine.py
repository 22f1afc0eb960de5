"""Split landed raw blocks into good blocks and blocks to quarantine before ingest.

A block is quarantined when another distinct hash landed at its height
('conflicting_hash') or, failing that, when no timestamp resolves
('no_timestamp'). The failure list is joined back to the raw rows to write the
two sets apart; the list is usually tiny, and AQE turns the join into a
broadcast at run time when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators.blocks import validate_raw_blocks


def split_raw_blocks(spark: SparkSession, raw: DataFrame, good_root: str, quarantine_root: str) -> DataFrame:
    """Write good and quarantined raw blocks under separate new roots; return the failure list.

    Both roots must not exist yet. The failure list is written first (it is
    small and read twice); the raw rows are then scanned once into a staging
    folder split by status, whose two halves are moved into place.
    """
    from chainlens.sources import storage

    for root in (good_root, f"{quarantine_root}/blocks"):
        if storage.path_exists(spark, root):
            raise FileExistsError(f"{root} exists; split into new folders")
    run = storage.now_ms()
    failures_root = f"{quarantine_root}/failures-{run}"
    validate_raw_blocks(raw).write.mode("errorifexists").parquet(failures_root)
    failures = spark.read.parquet(failures_root)
    staged = f"{quarantine_root}/_split-{run}"
    (
        raw.join(failures.select("chain", "hash", "reason"), ["chain", "hash"], "left")
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantined")))
        .write.mode("errorifexists")
        .partitionBy("status", "chain")
        .parquet(staged)
    )
    for status, target in (("good", good_root), ("quarantined", f"{quarantine_root}/blocks")):
        if storage.path_exists(spark, f"{staged}/status={status}"):
            storage.rename(spark, f"{staged}/status={status}", target)
    return failures.select("chain", "block_number", "hash", "reason")
