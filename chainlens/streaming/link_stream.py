"""Settles domain-to-consensus links while blocks and the side mapping arrive.

Landed domain blocks and mapping rows are read as streams and meet under the
lower-cased domain hash in one streaming aggregate. Its state holds, per hash, the
blocks seen and the least and greatest mapping value: all that decides a link.
So a block waits for its mapping for as long as it takes, and a second, different value
makes it unresolved again. Each batch appends the blocks whose state changed, with the
batch's number; of a block's rows the one with the highest number counts. A batch that runs
again after a stop writes the same rows under the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlens import schemas
from chainlens.functions import extract
from chainlens.sources import storage

SETTLED = "block_number bigint, hash string, digest_link string, resolved_link string, link_source string"
_BLOCK = "struct<hash:string,block_number:bigint,digest_link:string>"


def settled(states: DataFrame) -> DataFrame:
    """One row per domain block of states (blocks, least, greatest), by the rules of `blocks.reconcile_links`."""
    rows = states.select(F.explode("blocks").alias("b"), F.when(F.col("least") == F.col("greatest"), F.col("least")).alias("mapped"))
    digest = F.col("b.digest_link")
    source = F.when(digest.isNotNull(), "digest").when(F.col("mapped").isNotNull(), "mapping").otherwise("unresolved")
    return rows.select("b.block_number", "b.hash", digest.alias("digest_link"), F.coalesce(digest, "mapped").alias("resolved_link"), source.alias("link_source"))


def _states(blocks: DataFrame, mapping: DataFrame) -> DataFrame:
    block = F.struct("hash", "block_number", extract.digest_link().alias("digest_link"))
    landed = blocks.where(F.col("chain") == F.lit(schemas.EVM)).select(
        F.lower("hash").alias("key"), block.alias("block"), F.lit(None).cast("string").alias("value")
    )
    values = mapping.select(F.lower("domain_hash").alias("key"), F.lit(None).cast(_BLOCK).alias("block"), F.lower("consensus_block_hash").alias("value"))
    # Copies of a block are equal, so the set holds one entry (more only if hashes differ in case alone).
    return landed.union(values).groupBy("key").agg(F.collect_set("block").alias("blocks"), F.min("value").alias("least"), F.max("value").alias("greatest"))


def stream_link_settlement(
    spark: SparkSession, raw_path: str, links_path: str, out_root: str, checkpoint: str,
    available_now: bool = False, seconds: int = 60,
) -> StreamingQuery:
    """Start settling links from files under `raw_path` and `links_path`; read the result with `read_settled_links`.

    With `available_now` it consumes what has landed and stops; otherwise a batch runs every `seconds`.
    """
    raw = spark.readStream.schema(schemas.RAW_BLOCKS).parquet(raw_path)
    mapping = spark.readStream.schema(schemas.DOMAIN_LINKS).parquet(links_path)

    def append(states: DataFrame, batch_id: int) -> None:
        settled(states).withColumn("version", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_root)

    trigger = {"availableNow": True} if available_now else {"processingTime": f"{seconds} seconds"}
    writer = _states(raw, mapping).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(append).trigger(**trigger).start()


def read_settled_links(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per landed domain block, in its latest state."""
    if not storage.has_parquet(spark, out_root):
        return spark.createDataFrame([], SETTLED)
    rows = spark.read.schema(f"{SETTLED}, version bigint").parquet(out_root)
    latest = F.max(F.struct("version", "block_number", "digest_link", "resolved_link", "link_source")).alias("s")
    return rows.groupBy("hash").agg(latest).select("s.block_number", "hash", "s.digest_link", "s.resolved_link", "s.link_source")
