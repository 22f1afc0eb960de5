"""Interleaves the documents of many sources so that every stretch has the target weights.

Each source's documents form blocks of equal text length. Block k of a source
with weight w (as a share of all slots) is released at slot floor(k / w) and due before
slot ceil((k + 1) / w); earliest deadline first then gives each slot to one released
block. So at any slot a source is less than one block ahead of or behind its weight.

The schedule depends on the weights alone and repeats after PERIOD slots: it is a
small table, and documents find their places by a join and a range sort.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 1000
BLOCK_CHARS = 8192
# Documents whose running lengths one window sums up.
CHUNK = 5_000


def quotas(weights: list[float], period: int) -> list[int]:
    """Whole slots of a period for each weight, at least one each, by largest remainder."""
    total = sum(weights) or 1.0
    spare = period - len(weights)
    exact = [w / total * spare for w in weights]
    out = [1 + int(x) for x in exact]
    for i in sorted(range(len(out)), key=lambda i: int(exact[i]) - exact[i])[: period - sum(out)]:
        out[i] += 1
    return out


def schedule(quota: list[int]) -> list[tuple[int, int]]:
    """(source, block) of each slot of one period, by release times and earliest deadlines."""
    period = sum(quota)
    waiting = [(0, i, 0) for i in range(len(quota))]  # release, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    out = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * period // quota[i]), i, k))
        _, i, k = heapq.heappop(ready)
        out.append((i, k))
        if k + 1 < quota[i]:
            heapq.heappush(waiting, ((k + 1) * period // quota[i], i, k + 1))
    return out


def _key(source: object) -> str:
    """A source as a text that is never null, so that joins on it keep their partitioning."""
    return "" if source is None else f"={source}"


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, smoothing: float = 0.7) -> DataFrame:
    """`docs` in mixed order: the same rows and columns, range-partitioned and sorted by their slots.

    `docs` has doc_id, text and source. Written files keep the order by name.
    `weights` are target shares of text; without them a source's share of the text to the power `smoothing`
    counts, which favours small sources. A source without a weight gets one slot of a period. Every row stays, once: when a source is used
    up its slots fall out, and the others go on at their weights. A null source is a
    source of its own; a null text has length 0. An empty table gives none.

    The sources and their total lengths pass through the driver, no documents do.
    """
    length = F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint")
    totals = docs.groupBy("source").agg(F.count("*").alias("n"), F.sum(length).alias("chars")).collect()
    if not totals:
        return docs
    given = [weights.get(t.source, 0.0) if weights else float(t.chars) ** smoothing for t in totals]
    quota = quotas(given, max(PERIOD, 4 * len(totals)))
    plan = [{"key": _key(totals[i].source), "block": k, "slot": slot} for slot, (i, k) in enumerate(schedule(quota))]
    facts = [{"key": _key(t.source), "quota": q, "chunks": -(-t.n // CHUNK)} for t, q in zip(totals, quota, strict=True)]
    table = lambda rows, kind: docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{kind}>>")))
    slots = table(plan, "key: string, block: bigint, slot: bigint")
    sources = table(facts, "key: string, quota: bigint, chunks: bigint")

    # A place in the source: documents in hashed order, summed up in chunks, then over chunks.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key")
    order = F.xxhash64("doc_id", "text").alias("order")
    chunk = F.pmod("order", "chunks").alias("chunk")
    sums = docs.select(key, order, length.alias("length")).join(F.broadcast(sources), "key")
    sums = sums.groupBy("key", chunk).agg(F.sum("length").alias("sum"))
    before = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("key", "chunk", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("key", "chunk").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.select(F.struct("*").alias("row"), key, order, length.alias("length")).join(F.broadcast(sources), "key")
    placed = placed.select("row", "key", "order", "length", "quota", chunk).withColumn("at", F.coalesce(F.sum("length").over(within), F.lit(0)))
    placed = placed.join(sums, ["key", "chunk"]).withColumn("at", F.col("at") + F.col("base"))
    placed = placed.withColumn("number", F.expr(f"at div {BLOCK_CHARS}")).withColumn("block", F.expr("number % quota"))
    placed = placed.join(F.broadcast(slots), ["key", "block"]).select(
        "row", "order", "at", F.expr(f"number div quota * {sum(quota)} + slot").alias("slot")
    )
    return placed.repartitionByRange("slot", "at", "order").sortWithinPartitions("slot", "at", "order").select("row.*")
