"""One scheduled run that brings both stored datasets up to date from the landed blocks.

It appends only. Links that the side mapping gives to blocks already stored are kept in a
dataset of their own, `block_links`, and take their place when block_times is read: no stored
file is rewritten or removed, so readers and a run that is cut short do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators import blocks
from chainlens.plans.backfill import backfill_block_times, backfill_offline_operators
from chainlens.plans.forks import settle_forked_blocks
from chainlens.plans.ranges import JOB_CHAINS
from chainlens.sources import storage
from chainlens.sources.tables import read_declared

_LINKS = "hash string, resolved_link string"


def read_dataset(spark: SparkSession, root: str, name: str, stored: DataFrame | None = None) -> DataFrame:
    """`block_times` or `offline_operators` under `root`, after the rows of `stored`; block_times with the links filled in later."""
    schema, path = schemas.TABLES[name], f"{root}/{name}"
    rows = read_declared(spark, path, schema) if storage.has_parquet(spark, path) else spark.createDataFrame([], schema)
    rows = rows.select(*schema.fieldNames())
    rows = rows if stored is None else stored.select(*schema.fieldNames()).union(rows)
    if name != "block_times" or not storage.has_parquet(spark, f"{root}/block_links"):
        return rows
    open_ = (F.col("chain") == F.lit(schemas.EVM)) & F.col("consensus_block_hash").isNull()
    links = spark.read.schema(_LINKS).parquet(f"{root}/block_links").groupBy("hash").agg(F.min("resolved_link").alias("resolved_link"))
    filled = rows.where(open_).join(links, "hash", "left").withColumn("consensus_block_hash", F.col("resolved_link"))
    return rows.where(~open_).unionByName(filled.drop("resolved_link"))


def fill_links(spark: SparkSession, raw: DataFrame, mapping: DataFrame, root: str, stored: DataFrame | None = None) -> DataFrame:
    """Add the links that `reconcile_links` finds for stored domain blocks without one; returns them."""
    open_ = read_dataset(spark, root, "block_times", stored).where((F.col("chain") == F.lit(schemas.EVM)) & F.col("consensus_block_hash").isNull())
    found = blocks.reconcile_links(raw, mapping).where("resolved_link is not null").select("hash", "resolved_link")
    found = storage.Workspace(spark, "fill-links").write(found.join(open_.select("hash").distinct(), "hash", "left_semi"))
    found.write.mode("append").parquet(f"{root}/block_links")
    return found


def refresh_datasets(
    spark: SparkSession, raw: DataFrame, mapping: DataFrame, root: str,
    stored_block_times: DataFrame | None = None, stored_offline: DataFrame | None = None,
) -> DataFrame:
    """Backfill block_times, settle its forks, fill its links and backfill offline_operators under `root`.

    Each step sees what the ones before stored. `stored_block_times` and `stored_offline` are earlier rows kept
    elsewhere. Returns one row per dataset and chain: rows added, those of them that came from settled
    forks, links filled, blocks that are held back for a fault and not stored, and the highest stored height.
    A second run over the same landed blocks adds and fills nothing.
    """
    work = storage.new_run_dir(spark, "refresh")
    held = lambda: read_dataset(spark, root, "block_times", stored_block_times)
    where = {"root": f"{root}/block_times", "quarantine_root": f"{root}/quarantine"}
    added = backfill_block_times(spark, raw, stored=held(), **where)
    settled = settle_forked_blocks(spark, raw, work=f"{work}/forks", stored=held(), **where)
    links = fill_links(spark, raw, mapping, root, stored_block_times)
    offline = backfill_offline_operators(
        spark, raw, f"{root}/offline_operators", stored=read_dataset(spark, root, "offline_operators", stored_offline)
    )
    bad = blocks.validate_raw_blocks(raw).join(held().select("chain", "hash").distinct(), ["chain", "hash"], "left_anti")
    counts = ["added_rows", "settled_rows", "links_filled", "quarantined_blocks"]

    def part(dataset: str, rows: DataFrame, counted: tuple[str, ...] = (), height: bool = False) -> DataFrame:
        """Rows per chain, counted under some of the names; small partial results instead of one wide join."""
        return rows.groupBy(F.lit(dataset).alias("dataset"), "chain").agg(
            *[(F.count("*") if c in counted else F.lit(0).cast("bigint")).alias(c) for c in counts],
            (F.max("block_number") if height else F.lit(None).cast("bigint")).alias("last_height"),
        )

    consensus = F.lit(schemas.CONSENSUS).alias("chain")
    parts = [
        part("block_times", added, ("added_rows",)),
        part("block_times", settled, ("added_rows", "settled_rows")),
        part("block_times", links.select(F.lit(schemas.EVM).alias("chain")), ("links_filled",)),
        part("block_times", bad, ("quarantined_blocks",)),
        part("block_times", held(), height=True),
        part("offline_operators", offline.select(consensus), ("added_rows",)),
        part("offline_operators", read_dataset(spark, root, "offline_operators", stored_offline).select(consensus, "block_number"), height=True),
    ]
    report = spark.createDataFrame(JOB_CHAINS, "dataset string, chain string")
    for p in parts:
        report = report.unionByName(p, allowMissingColumns=True)
    known = F.struct("dataset", "chain").isin(*[F.struct(F.lit(d), F.lit(c)) for d, c in JOB_CHAINS])
    return report.where(known).groupBy("dataset", "chain").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.max("last_height").alias("last_height")
    )
