"""Operators over landed raw blocks: timestamps, enrichment, links, deltas and chain checks.

Design for scale:

* Nested arrays are read once, next to the scan, into narrow per-block records;
  only those narrow rows are ever shuffled.
* Everything that compares a block with its neighbour heights (deltas, reorg
  edges, fork siblings, conflict checks) is one `groupBy(chain, height)`: each
  block is sent to its own height and, as a possible parent, to the height
  above. `collect_set` runs a partial aggregate before the shuffle, so repeated
  copies of a block collapse map-side and a height group holds at most the few
  distinct hashes landed there. No window is partitioned by chain, which would
  put a whole chain into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions import extract, timeutil

BLOCK_FIELDS = [
    "hash",
    "parent_hash",
    "timestamp_ms",
    "contained_store_segment_headers",
    "bundle_count",
    "consensus_block_hash",
]


def block_records(raw: DataFrame, distinct: bool = True, segment_section: str = extract.SEGMENT_SECTION) -> DataFrame:
    """One narrow row per landed block, with its resolved time and enrichment.

    Consensus rows carry the segment-header flag and the bundle count; domain
    rows carry the consensus hash from their digest. The other chain's columns
    are null. With `distinct=False` repeated copies are kept, for callers that
    group by height anyway (`collect_set` collapses them there, map-side), which
    saves a shuffle. Segment-header events are looked for in `segment_section`.
    """
    is_consensus = F.col("chain") == F.lit(schemas.CONSENSUS)
    is_evm = F.col("chain") == F.lit(schemas.EVM)
    rec = raw.select(
        "chain",
        "block_number",
        "hash",
        "parent_hash",
        extract.resolved_timestamp().alias("timestamp_ms"),
        F.when(is_consensus, extract.has_event((segment_section, extract.SEGMENT_HEADER_STORED))).alias(
            "contained_store_segment_headers"
        ),
        F.when(is_consensus, extract.event_count(extract.BUNDLE_STORED)).alias("bundle_count"),
        F.when(is_evm, extract.digest_link()).alias("consensus_block_hash"),
    )
    return rec.distinct() if distinct else rec


def _null_like(c: Column) -> Column:
    """A null of the same type as `c` (folds to a typed null literal)."""
    return F.when(F.lit(False), c)


def height_groups(
    records: DataFrame,
    own: list[str],
    neighbour: list[str],
    neighbour_offset: int = 1,
) -> DataFrame:
    """Group blocks by (chain, height) together with the blocks of an adjacent height.

    Returns `chain, h, blks, nbrs`: `blks` is the set of structs of `own`
    fields of the blocks at height h; `nbrs` the set of structs of `neighbour`
    fields of blocks at height h - neighbour_offset (offset 1: the height below,
    offset -1: the height above). One shuffle of narrow rows.
    """
    own_s = F.struct(*[F.col(c) for c in own])
    nbr_s = F.struct(*[F.col(c) for c in neighbour])
    sent = records.select(
        "chain",
        F.explode(
            F.array(
                F.struct(
                    F.col("block_number").alias("h"),
                    own_s.alias("blk"),
                    _null_like(nbr_s).alias("nbr"),
                ),
                F.struct(
                    (F.col("block_number") + F.lit(neighbour_offset)).alias("h"),
                    _null_like(own_s).alias("blk"),
                    nbr_s.alias("nbr"),
                ),
            )
        ).alias("x"),
    ).select("chain", "x.h", "x.blk", "x.nbr")
    return sent.groupBy("chain", "h").agg(
        F.collect_set("blk").alias("blks"), F.collect_set("nbr").alias("nbrs")
    )


def _distinct_hashes(arr: str) -> Column:
    return F.size(F.array_distinct(F.transform(F.col(arr), lambda b: b["hash"])))


def linked_blocks(records: DataFrame) -> DataFrame:
    """Blocks that extend the single block landed just below them, with their delta.

    A block yields a row when its height holds one distinct hash, the height
    below holds exactly one distinct hash, and that hash is its parent. The
    delta keeps its sign. Run starts, reorg edges and conflicted heights yield
    nothing. Output: chain, block_number, the block fields and delta_since_parent_ms.
    """
    g = height_groups(records, BLOCK_FIELDS, ["hash", "timestamp_ms"])
    b = F.get(F.col("blks"), 0)
    p = F.get(F.col("nbrs"), 0)
    return g.where(
        (_distinct_hashes("blks") == 1)
        & (_distinct_hashes("nbrs") == 1)
        & (b["parent_hash"] == p["hash"])
    ).select(
        "chain",
        F.col("h").alias("block_number"),
        b["hash"].alias("hash"),
        b["parent_hash"].alias("parent_hash"),
        b["timestamp_ms"].alias("timestamp_ms"),
        (b["timestamp_ms"] - p["timestamp_ms"]).alias("delta_since_parent_ms"),
        b["contained_store_segment_headers"].alias("contained_store_segment_headers"),
        b["bundle_count"].alias("bundle_count"),
        b["consensus_block_hash"].alias("consensus_block_hash"),
    )


def block_deltas(raw: DataFrame) -> DataFrame:
    """Linked blocks of landed raw blocks, with their deltas (see `linked_blocks`)."""
    return linked_blocks(block_records(raw, distinct=False))


def reorg_edges(raw: DataFrame) -> DataFrame:
    """Blocks whose parent is not the one block landed at the height below.

    Heights with no block below, or with several distinct hashes below, are not
    edges. Output: chain, block_number, hash, parent_hash, prev_hash.
    """
    rec = raw.select("chain", "block_number", "hash", "parent_hash")
    g = height_groups(rec, ["hash", "parent_hash"], ["hash"])
    return (
        g.where(_distinct_hashes("nbrs") == 1)
        .select("chain", "h", F.get(F.col("nbrs"), 0)["hash"].alias("prev_hash"), F.explode("blks").alias("b"))
        .where(F.col("b.parent_hash") != F.col("prev_hash"))
        .select(
            "chain",
            F.col("h").alias("block_number"),
            F.col("b.hash").alias("hash"),
            F.col("b.parent_hash").alias("parent_hash"),
            "prev_hash",
        )
    )


def fork_siblings(raw: DataFrame) -> DataFrame:
    """Blocks sharing their height with another hash, and whether a landed child builds on each."""
    rec = raw.select("chain", "block_number", "hash", "parent_hash")
    # Each block is also sent to the height below as a child, carrying its parent hash.
    g = height_groups(rec, ["hash", "parent_hash"], ["parent_hash"], neighbour_offset=-1)
    siblings = _distinct_hashes("blks")
    return (
        g.where(siblings > 1)
        .select(
            "chain",
            "h",
            siblings.cast("bigint").alias("siblings"),
            F.transform("nbrs", lambda c: c["parent_hash"]).alias("child_parents"),
            F.explode("blks").alias("b"),
        )
        .select(
            "chain",
            F.col("h").alias("block_number"),
            F.col("b.hash").alias("hash"),
            F.col("b.parent_hash").alias("parent_hash"),
            "siblings",
            F.array_contains("child_parents", F.col("b.hash")).alias("has_child"),
        )
        .dropDuplicates(["chain", "hash"])
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Quarantine checks over narrow records (chain, block_number, hash, timestamp_ms)."""
    rec = records.select("chain", "block_number", "hash", F.col("timestamp_ms").isNull().alias("no_ts"))
    per_height = rec.groupBy("chain", "block_number").agg(
        F.collect_set(F.struct("hash", "no_ts")).alias("blks")
    )
    return (
        per_height.select(
            "chain", "block_number", _distinct_hashes("blks").alias("n"), F.explode("blks").alias("b")
        )
        .select(
            "chain",
            "block_number",
            F.col("b.hash").alias("hash"),
            F.when(F.col("n") > 1, F.lit("conflicting_hash"))
            .when(F.col("b.no_ts"), F.lit("no_timestamp"))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["chain", "hash"])
    )


def validate_raw_blocks(raw: DataFrame) -> DataFrame:
    """Blocks to quarantine before ingest, with the first failed check.

    'conflicting_hash' when another distinct hash landed at the same height,
    else 'no_timestamp' when no timestamp resolves. Exact repeats are not failures.
    """
    return validate_records(
        raw.select("chain", "block_number", "hash", extract.resolved_timestamp().alias("timestamp_ms"))
    )


def height_gaps(raw: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Maximal runs of missing heights strictly between a chain's lowest and highest landed height.

    Heights are cut into fixed buckets. Within a bucket (at most `bucket_size`
    heights, one task each) `lead` finds the next landed height; the last height
    of a bucket takes the first height of the next non-empty bucket from a
    per-bucket summary whose size is the number of buckets, not of rows.
    """
    from pyspark.sql import Window

    heights = (
        raw.select("chain", "block_number")
        .withColumn("bucket", F.floor(F.col("block_number") / F.lit(bucket_size)).cast("bigint"))
        .repartition("chain", "bucket")
        .dropDuplicates(["chain", "bucket", "block_number"])
    )
    in_bucket = Window.partitionBy("chain", "bucket").orderBy("block_number")
    with_next = heights.withColumn("next_in_bucket", F.lead("block_number").over(in_bucket))
    summary = heights.groupBy("chain", "bucket").agg(F.min("block_number").alias("bucket_min"))
    by_bucket = Window.partitionBy("chain").orderBy("bucket")
    next_bucket = summary.select(
        "chain", "bucket", F.lead("bucket_min").over(by_bucket).alias("next_bucket_min")
    )
    nxt = with_next.join(next_bucket, ["chain", "bucket"], "left").select(
        "chain",
        "block_number",
        F.coalesce("next_in_bucket", "next_bucket_min").alias("next_height"),
    )
    return nxt.where(F.col("next_height") > F.col("block_number") + 1).select(
        "chain",
        (F.col("block_number") + 1).alias("gap_start"),
        (F.col("next_height") - 1).alias("gap_end"),
        (F.col("next_height") - F.col("block_number") - 1).alias("missing_count"),
    )


def resolve_timestamps(raw: DataFrame) -> DataFrame:
    """Each distinct (chain, hash) with its resolved timestamp and where it came from."""
    return raw.select(
        "chain",
        "block_number",
        "hash",
        extract.resolved_timestamp().alias("timestamp_ms"),
        extract.timestamp_source().alias("source"),
    ).dropDuplicates(["chain", "hash"])


def consensus_enrichment(raw: DataFrame, segment_section: str = extract.SEGMENT_SECTION) -> DataFrame:
    """Consensus blocks with the segment-header flag (an event in `segment_section`) and the number of stored bundles."""
    return (
        raw.where(F.col("chain") == F.lit(schemas.CONSENSUS))
        .select(
            "block_number",
            "hash",
            extract.has_event((segment_section, extract.SEGMENT_HEADER_STORED)).alias("contained_store_segment_headers"),
            extract.event_count(extract.BUNDLE_STORED).alias("bundle_count"),
        )
        .dropDuplicates(["hash"])
    )


def domain_links_from_digest(raw: DataFrame) -> DataFrame:
    """Domain blocks with the consensus hash their header digest points to (or null)."""
    return (
        raw.where(F.col("chain") == F.lit(schemas.EVM))
        .select("block_number", "hash", extract.digest_link().alias("consensus_block_hash"))
        .dropDuplicates(["hash"])
    )


def reconcile_links(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Fill missing digest links of domain blocks from a side mapping.

    The mapping is matched on the lower-cased domain hash and used only when it
    gives exactly one distinct lower-cased consensus hash. link_source says
    whether the link came from the digest, the mapping, or stays unresolved.
    """
    blocks = domain_links_from_digest(raw).withColumnRenamed("consensus_block_hash", "digest_link")
    values = (
        mapping.select(
            F.lower("domain_hash").alias("domain_key"),
            F.lower("consensus_block_hash").alias("value"),
        )
        .groupBy("domain_key")
        .agg(F.count_distinct("value").alias("n_values"), F.min("value").alias("value"))
    )
    joined = blocks.join(values, F.lower(blocks["hash"]) == values["domain_key"], "left")
    mapped = F.when(F.col("n_values") == 1, F.col("value"))
    return joined.select(
        "block_number",
        "hash",
        "digest_link",
        F.coalesce("digest_link", mapped).alias("resolved_link"),
        F.when(F.col("digest_link").isNotNull(), F.lit("digest"))
        .when(mapped.isNotNull(), F.lit("mapping"))
        .otherwise(F.lit("unresolved"))
        .alias("link_source"),
    )


def link_source_agreement(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per source of the side mapping: how often its link agrees with the header digest.

    Mapping rows count once per (lower-cased domain hash, lower-cased link,
    source). Each is matched to the landed domain block of that hash (case
    ignored): `blocks_found` counts matches, `with_digest` those whose block
    carries a digest link, `agree` and `disagree` compare the two links.
    """
    digest = (
        domain_links_from_digest(raw)
        .groupBy(F.lower("hash").alias("_key"))
        .agg(F.max("consensus_block_hash").alias("_digest"))
        .withColumn("_landed", F.lit(True))
    )
    m = mapping.select(
        F.lower("domain_hash").alias("_key"), F.lower("consensus_block_hash").alias("_link"), "source"
    ).distinct()
    j = m.join(digest, "_key", "left")
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("mapping_rows"),
        F.count_if(F.col("_landed").isNotNull()).alias("blocks_found"),
        F.count_if(F.col("_digest").isNotNull()).alias("with_digest"),
        F.count_if(F.col("_digest") == F.col("_link")).alias("agree"),
        F.count_if(F.col("_digest").isNotNull() & (F.col("_digest") != F.col("_link"))).alias("disagree"),
    )


def landing_quality_daily(raw: DataFrame) -> DataFrame:
    """Per chain and UTC day of the block time: landed blocks and how many fail each check.

    blocks counts distinct hashes; conflicted those at a height holding another
    hash; reorg_edges those whose height below holds exactly one hash that is
    not their parent; no_timestamp those whose time does not resolve (their day
    is null). One grouping by height, as in the linking.
    """
    rec = raw.select(
        "chain", "block_number", "hash", "parent_hash", extract.resolved_timestamp().alias("timestamp_ms")
    )
    g = height_groups(rec, ["hash", "parent_hash", "timestamp_ms"], ["hash"])
    per_block = g.where(F.size("blks") > 0).select(
        "chain",
        _distinct_hashes("blks").alias("_n"),
        _distinct_hashes("nbrs").alias("_below"),
        F.get(F.col("nbrs"), 0)["hash"].alias("_prev"),
        F.explode("blks").alias("b"),
    )
    day = timeutil.utc_date_of_ms(F.col("b.timestamp_ms"))
    return per_block.groupBy("chain", day.alias("day")).agg(
        F.count("*").alias("blocks"),
        F.count_if(F.col("_n") > 1).alias("conflicted"),
        F.count_if((F.col("_below") == 1) & (F.col("b.parent_hash") != F.col("_prev"))).alias("reorg_edges"),
        F.count_if(F.col("b.timestamp_ms").isNull()).alias("no_timestamp"),
    )
