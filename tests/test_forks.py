"""Rows recovered at forked heights, and backfills of one chain over its own range.

Blocks built here are made up for the tests.
"""

from __future__ import annotations

import datetime

from builders import UTC, chain_rows, h, raw_block, raw_df

from chainlens.operators import block_reports
from chainlens.plans import backfill, forks
from chainlens.sources.tables import read_block_times, with_chain_names


def test_settled_forks_give_their_rows_once(spark, scratch):
    rows = chain_rows("consensus", "c", [6 * i for i in range(12)])
    rows += [raw_block("consensus", n, h("s", n), h("c", n - 1), ts_ms=1) for n in (3, 5, 11)]
    rows.append(raw_block("consensus", 6, h("s", 6), h("s", 5), ts_ms=2))  # a losing branch of two blocks
    raw, root, quarantine = raw_df(spark, rows), f"{scratch}/bt", f"{scratch}/q"
    first = backfill.backfill_block_times(spark, raw, root, k=0, start=1, ingestion_ts_ms=1)
    assert sorted(r.block_number for r in first.collect()) == [2, 8, 9, 10]
    for run, added in ((1, [3, 4, 5, 6, 7]), (2, [])):
        got = forks.settle_forked_blocks(
            spark, raw, root, f"{scratch}/w{run}", quarantine_root=quarantine, depth=4, ingestion_ts_ms=10 + run
        ).collect()
        assert sorted(r.block_number for r in got) == added
        assert all(r.hash == h("c", r.block_number) and r.delta_since_parent_ms == 6000 for r in got)
        # Nothing lies four heights above the last fork.
        assert sorted(r.hash for r in spark.read.parquet(quarantine).collect()) == sorted([h("c", 11), h("s", 11)])


def test_a_gap_above_a_fork_leaves_it_open(spark):
    rows = [r for r in chain_rows("evm", "d", [6 * i for i in range(9)]) if r["block_number"] != 5]
    rows.append(raw_block("evm", 3, h("s", 3), h("d", 2), ts_ms=1))
    (fork,) = forks.forked_heights(raw_df(spark, rows), depth=4).collect()
    assert (fork.block_number, sorted(fork.siblings), fork.confirmed) == (3, sorted([h("d", 3), h("s", 3)]), [])


def test_one_chain_is_backfilled_under_its_stored_name(spark, scratch):
    raw = raw_df(spark, chain_rows("consensus", "c", [6 * i for i in range(20)]) + chain_rows("evm", "d", [7 * i for i in range(20)]))
    root = f"{scratch}/bt"
    backfill.backfill_block_times(spark, raw, root, k=0, end=5, ingestion_ts_ms=1)
    start = datetime.datetime.fromtimestamp(60, UTC)
    for run, heights in ((2, [10, 11, 12, 13]), (3, [])):  # height 10 is the first at 60 s or later
        got = backfill.backfill_chain(spark, raw, root, "evm", start, 4, "domain", ingestion_ts_ms=run).collect()
        assert sorted(r.block_number for r in got) == heights
    stored = read_block_times(spark, root)
    assert {r.chain: r["count"] for r in stored.groupBy("chain").count().collect()} == {"consensus": 4, "evm": 4, "domain": 4}
    report = block_reports.block_time_stats(with_chain_names(stored, {"domain": "evm"}), chain="evm", exact=True)
    assert report.first()[0] == 8
    late = datetime.datetime.fromtimestamp(10_000, UTC)
    assert backfill.backfill_chain(spark, raw, root, "evm", late, 4).count() == 0
