"""A manifest of a dataset as hash trees: a digest of every row, of every source and of the whole.

Rows are the leaves of their source's tree, and the sources' roots are the leaves of
the tree above. Up to 16 neighbours are hashed into one node. Each row comes with its
proof: the digests beside it on every level up to the root. Nodes find these by pointer
jumping: each holds the nodes up to some ancestor, and a join with the ancestor's own
doubles the distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.tables import Workspace

WIDTH = 16
DIGEST_CHARS = 64
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
_TOP = "top"  # sources' own tags are empty or start with "="


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's COLUMNS, each with its length in bytes; `changed` replaces columns by name."""
    parts = []
    for name in COLUMNS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def root_from(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def _numbered(rows: DataFrame, order: list[str], work: Workspace) -> DataFrame:
    """`rows` with their place `pos` in their `grp` by `order`, and the group's size `n`; a large group is split over tasks."""
    by = [F.col(c).asc_nulls_first() for c in ("grp", *order)]
    rows = work.write(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    stretches = rows.groupBy("grp", part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    # One row per group and task that holds some of it.
    group = Window.partitionBy("grp")
    before = F.coalesce(F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = stretches.select("grp", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("n"))
    placed = rows.withColumn("_part", part).join(stretches, ["grp", "_part"])
    return placed.withColumn("pos", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _runs(nodes: DataFrame, work: Workspace) -> tuple[list[DataFrame], int]:
    """The inner nodes above `nodes` (grp, pos, n, digest) by level, up to one node per group, and their number of levels."""
    levels, most = [], nodes.agg(F.max("n")).first()[0] or 0
    level = nodes.select("grp", F.lit(0).alias("level"), "pos", "n", "digest")
    while most > 1:
        run = level.where("n > 1").groupBy("grp", F.shiftright("pos", 4).alias("pos")).agg(
            F.first(F.col("level") + 1).alias("level"),
            F.first(F.shiftright(F.col("n") + (WIDTH - 1), 4)).alias("n"),
            F.array_sort(F.collect_list(F.struct("pos", "digest"))).alias("nodes"),
        )
        run = run.withColumn("members", F.array_join(F.transform("nodes", lambda x: x["digest"]), "")).drop("nodes")
        level = work.write(run.withColumn("digest", F.sha2("members", 256)))
        levels.append(level)
        most = -(-most // WIDTH)
    return levels, len(levels)


def _key(group: Column | str, level: Column | int, pos: Column) -> Column:
    of = F.lit(level) if isinstance(level, int) else level
    return F.struct(F.lit(group).alias("grp") if isinstance(group, str) else group.alias("grp"), of.cast("int").alias("level"), pos.cast("bigint").alias("pos"))


def _up(sources: int) -> Column:
    """Key of the node above a node; `rank` is set on the last node of a source."""
    over = F.when(F.col("rank").isNotNull() & F.lit(sources > 1), _key(_TOP, 1, F.shiftright("rank", 4)))
    return F.when(F.col("n") > 1, _key(F.col("grp"), F.col("level") + 1, F.shiftright("pos", 4))).otherwise(over)


def _ranked(nodes: DataFrame, ranks: DataFrame) -> DataFrame:
    """`nodes` with the `rank` of their source where they are its last node, else null."""
    below = nodes.where("n > 1").withColumn("rank", F.lit(None).cast("bigint"))
    return below.unionByName(nodes.where("n = 1").join(ranks, "grp", "left"))


def _place() -> Column:
    """A node's place among the nodes that are hashed together with it."""
    return F.when(F.col("n") > 1, F.col("pos")).otherwise(F.col("rank")).bitwiseAND(WIDTH - 1).cast("int")


def prove_rows(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row's leaf digest, its source's subroot, the dataset's root, and its proof.

    Leaves stand by doc_id within their source, sources by their UTF-8 bytes, nulls
    first; rows with equal doc_id stand by their digests. `path` lists the digests
    `left` and `right` of the row's node on every level, from the leaf up (both are
    empty for a node alone); a table of one row has an empty path, its leaf is the root, and an
    empty table gives no rows. The result has doc_id, leaf, subroot, root, path and
    the columns named in `keep`; others are neither hashed nor returned.
    """
    work = Workspace(docs.sparkSession, "merkle")
    kept = F.struct(F.lit(0).alias("_"), *keep).alias("kept")
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(source.alias("grp"), "doc_id", leaf_digest().alias("digest"), kept)
    leaves = _numbered(leaves, ["doc_id", "digest"], work)
    runs, height = _runs(leaves, work)
    last = leaves.where("n = 1").select("grp", "digest")
    for level in runs:
        last = last.union(level.where("n = 1").select("grp", "digest"))
    subroots = work.write(_numbered(last.select(F.lit(_TOP).alias("grp"), F.col("grp").alias("tag"), "digest"), ["tag"], work))
    sources = subroots.count()
    top, top_height = _runs(subroots, work)
    ranks = subroots.select(F.col("tag").alias("grp"), F.col("pos").alias("rank"))
    leaves = _ranked(leaves.withColumn("level", F.lit(0)), ranks).withColumn("up", _up(sources)).withColumn("place", _place())
    result = ["doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *[F.col("kept")[c].alias(c) for c in keep]]
    if not runs and not top:  # one row, or none
        path = F.array().cast("array<struct<left:string,right:string>>")
        return leaves.select("*", F.col("digest").alias("subroot"), F.col("digest").alias("root"), path.alias("path")).select(*result)
    nodes = None
    for level in runs + top:
        own = F.when((F.col("n") == 1) & (F.col("grp") != _TOP), F.col("digest"))
        part = _ranked(level, ranks).withColumn("up", _up(sources)).select(
            _key(F.col("grp"), F.col("level"), F.col("pos")).alias("node"), "up",
            F.array("members").alias("members"), F.array(_place()).alias("places"),
            own.alias("subroot"), F.when(F.col("up").isNull(), F.col("digest")).alias("root"),
        )
        nodes = part if nodes is None else nodes.union(part)
    nodes = work.write(nodes)
    reach = 1
    while reach < height + top_height:
        far = nodes.select(*[F.col(c).alias(f"far_{c}") for c in nodes.columns])
        none = lambda c, kind: F.coalesce(c, F.array().cast(kind))
        nodes = work.write(nodes.join(far, F.col("up") == F.col("far_node"), "left").select(
            "node", F.col("far_up").alias("up"),
            F.concat("members", none("far_members", "array<string>")).alias("members"),
            F.concat("places", none("far_places", "array<int>")).alias("places"),
            F.coalesce("subroot", "far_subroot").alias("subroot"), F.coalesce("root", "far_root").alias("root"),
        ))
        reach *= 2
    found = leaves.join(nodes.drop("up"), F.col("up") == F.col("node"), "left")
    places = F.concat(F.array("place"), F.col("places"))
    path = F.transform("members", lambda m, i: F.struct(
        F.substring(m, F.lit(1), F.get(places, i) * DIGEST_CHARS).alias("left"),
        F.substring(m, F.get(places, i) * DIGEST_CHARS + DIGEST_CHARS + 1, F.lit(WIDTH * DIGEST_CHARS)).alias("right"),
    ))
    subroot = F.when(F.col("n") == 1, F.col("digest")).otherwise(F.col("subroot"))
    return found.withColumn("subroot", subroot).withColumn("path", path).select(*result)
