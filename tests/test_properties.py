"""Properties: linking against a brute force on random chains, partitions, sums, and lag."""

from __future__ import annotations

import random

from builders import h, raw_block, raw_df

from chainlens import jobs
from chainlens.operators import blocks


def _brute_force(rows):
    """Expected (chain, height) -> delta, straight from the linking rule."""
    by_height = {}
    for r in rows:
        by_height.setdefault((r["chain"], r["block_number"]), {})[r["hash"]] = r
    out = {}
    for (chain, n), here in by_height.items():
        below = by_height.get((chain, n - 1), {})
        if len(here) != 1 or len(below) != 1:
            continue
        (b,) = here.values()
        (p,) = below.values()
        if b["parent_hash"] != p["hash"]:
            continue
        def ts(r):
            arg = r["extrinsics"][0]["args"][0] if r["extrinsics"] and r["extrinsics"][0]["args"] else None
            return int(arg) if arg is not None and arg.isdigit() else r["state_timestamp_ms"]

        out[(chain, n)] = None if ts(b) is None or ts(p) is None else ts(b) - ts(p)
    return out


def test_linking_matches_brute_force_on_random_chains(spark):
    rng = random.Random(7)
    rows = []
    for c in range(40):
        chain = f"chain{c}"  # made-up chains, one per random case
        n_blocks = rng.randint(1, 25)
        t = 1_700_000_000_000
        for n in range(1, n_blocks + 1):
            if rng.random() < 0.15:
                continue  # a missing height
            t += rng.randint(-2000, 9000)
            parent = h(f"{c}x", n - 1) if rng.random() > 0.1 else h(f"{c}bad", n)
            ts = t if rng.random() > 0.1 else None
            blk = raw_block(chain, n, h(f"{c}x", n), parent, ts_ms=ts, state=None if ts is not None else rng.choice([None, t]))
            rows.append(blk)
            if rng.random() < 0.1:
                rows.append(dict(blk))  # an exact repeat
            if rng.random() < 0.08:
                rows.append(raw_block(chain, n, h(f"{c}sib", n), parent, ts_ms=t + 1))  # a conflicting sibling
    got = {(r["chain"], r["block_number"]): r["delta_since_parent_ms"] for r in blocks.block_deltas(raw_df(spark, rows)).collect()}
    assert got == _brute_force(rows)


def test_connected_and_unconnected_partition_consensus_rows(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        a = {r["hash"] for r in jobs.connected_blocks(spark, root).collect()}
        b = {r["hash"] for r in jobs.unconnected_blocks(spark, root).collect()}
        c = {r["hash"] for r in jobs.load_block_times(spark, root).where("chain = 'consensus'").collect()}
        assert a.isdisjoint(b) and a | b == c


def test_deltas_of_an_unbroken_chain_sum_to_its_span(spark):
    rng = random.Random(11)
    times = [0]
    for _ in range(200):
        times.append(times[-1] + rng.randint(1, 12_000))
    rows = [raw_block("consensus", n + 1, h("c", n + 1), h("c", n), ts_ms=t) for n, t in enumerate(times)]
    got = blocks.block_deltas(raw_df(spark, rows)).agg({"delta_since_parent_ms": "sum"}).collect()[0][0]
    assert got == times[-1] - times[0]


def test_linking_equals_lag_over_heights(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from chainlens.sources.tables import read_table

    raw = read_table(spark, f"{data_dir}/sf0.01", "raw_blocks")
    rec = blocks.block_records(raw)
    counts = rec.groupBy("chain", "block_number").agg(F.countDistinct("hash").alias("n"))
    single = rec.join(counts.where("n = 1"), ["chain", "block_number"], "left_semi")
    # Test-only check on small data: lag over a whole chain in one window.
    w = Window.partitionBy("chain").orderBy("block_number")
    lagged = (
        single.withColumn("prev_n", F.lag("block_number").over(w))
        .withColumn("prev_hash", F.lag("hash").over(w))
        .withColumn("prev_ts", F.lag("timestamp_ms").over(w))
        .join(counts.select("chain", (F.col("block_number") + 1).alias("block_number"), F.col("n").alias("n_below")),
              ["chain", "block_number"], "left")
        .where((F.col("prev_n") == F.col("block_number") - 1) & (F.col("n_below") == 1)
               & (F.col("prev_hash") == F.col("parent_hash")))
        .select("chain", "block_number", (F.col("timestamp_ms") - F.col("prev_ts")).alias("d"))
    )
    a = sorted(tuple(r) for r in lagged.collect())
    b = sorted(tuple(r) for r in blocks.block_deltas(raw).select("chain", "block_number", "delta_since_parent_ms").collect())
    assert a == b and len(a) > 0
