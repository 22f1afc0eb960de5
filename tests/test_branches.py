"""Branches against a plain walk over made-up trees of blocks."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from chainlens import jobs, schemas
from chainlens.operators import branches

START = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)


def random_trees(seed: int, n: int, chains=("consensus", "evm")) -> list[tuple]:
    """Blocks with forks of any depth and gaps, landing in nearly any order, some of them twice or at the same time."""
    rng = random.Random(seed)
    rows = []
    for chain in chains:
        blocks = [(1, "g")]
        for i in range(n):
            # Mostly build on one of the last blocks, sometimes far down, sometimes on one that never landed.
            number, parent = blocks[-1 - rng.choice([0, 0, 0, 0, 1, 2, min(len(blocks) - 1, rng.randrange(60))]) % len(blocks)]
            if rng.random() < 0.02:
                number, parent = number + 1, "lost"
            blocks.append((number + 1, f"{rng.randrange(16**6):06x}{i}"))
            rows.append((chain, *blocks[-1], parent, i * 1000 + rng.randrange(900), START + datetime.timedelta(seconds=i // 2 + rng.choice([0, 0, 0, 1, 40]))))
    rows += rng.sample(rows, n // 10)
    rng.shuffle(rows)
    return rows


def walk(rows):
    blocks = {(r[0], r[2]): r for r in rows}
    up = {k: (r[0], r[3]) if (r[0], r[3]) in blocks and blocks[r[0], r[3]][1] == r[1] - 1 else None for k, r in blocks.items()}

    def line(k):
        while k:
            yield k
            k = up[k]

    return blocks, up, line


def canonical(rows):
    blocks, up, line = walk(rows)
    trees = {}
    for k in blocks:
        trees.setdefault(list(line(k))[-1], []).append(k)
    final = set()
    for members in trees.values():
        final |= set(line(min(members, key=lambda k: (-blocks[k][1], blocks[k][5], k[1]))))
    return {
        (k[0], r[1], k[1], k in final, next(i for i, a in enumerate(line(k)) if a in final), r[4] - blocks[up[k]][4] if up[k] else None)
        for k, r in blocks.items()
    }


def reorgs(rows):
    blocks, up, line = walk(rows)
    out, head = set(), {}
    for k, r in sorted(blocks.items(), key=lambda x: (x[1][5], x[1][1], x[0][1])):
        old = head.get(k[0])
        if old and r[1] <= blocks[old][1]:
            continue
        head[k[0]] = k
        common = next((a for a in line(k) if a in set(line(old))), None) if old else None
        if common and common != old:
            number = blocks[common][1]
            out.add((k[0], k[1], old[1], r[5], number, blocks[old][1] - number, r[1] - number, blocks[old][1] - number <= 64))
    return out


@pytest.mark.parametrize(("seed", "n"), [(1, 700), (2, 40), (3, 1)])
def test_random_trees_equal_a_walk(spark, seed, n):
    rows = random_trees(seed, n)
    arrivals = spark.createDataFrame(rows, schemas.HEAD_ARRIVALS).repartition(5)
    got = branches.canonical_chain(arrivals).collect()
    assert {tuple(r) for r in got} == canonical(rows) and len(got) == len(canonical(rows))
    utc = lambda r: r[:3] + (r[3].astimezone(datetime.timezone.utc),) + r[4:]
    changes = [utc(tuple(r)) for r in branches.reorg_history(arrivals).collect()]
    assert set(changes) == reorgs(rows) and len(changes) == len(set(changes))
    assert n < 100 or len(changes) > 10


def test_stored_arrivals_equal_a_walk(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        rows = [tuple(r) for r in jobs.read_table(spark, root, "head_arrivals").collect()]
        assert {tuple(r) for r in jobs.canonical_chain(spark, root).collect()} == canonical(rows)
        assert {tuple(r) for r in jobs.reorg_history(spark, root).collect()} == reorgs(rows)


def test_no_arrivals(spark):
    none = spark.createDataFrame([], schemas.HEAD_ARRIVALS)
    assert branches.canonical_chain(none).count() == branches.reorg_history(none).count() == 0


def test_long_chains_take_few_joins(spark):
    n = 3000
    rows = spark.range(n).select(
        F.lit("evm").alias("chain"), F.col("id").alias("block_number"), F.format_string("%08d", F.col("id")).alias("hash"),
        F.format_string("%08d", F.col("id") - 1).alias("parent_hash"), F.lit(0).cast("bigint").alias("timestamp_ms"),
        F.timestamp_seconds("id").alias("landed_at"),
    )
    work = branches.Workspace(spark, "test")
    tables = branches.ancestors(branches.landed_blocks(rows, work), work)
    assert len(tables) == 13 and tables[-1].select("best.hash").distinct().count() == 1
