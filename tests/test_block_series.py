"""Block times over long periods: summaries, shifts and the interval of the domain gap.

All block times here are made up for the tests.
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from builders import bt_df, bt_row

from chainlens.operators import block_shifts, block_summaries

DAY = 86_400_000
START = 19_700 * DAY


def _blocks(days: int, per_day: int, seed: int = 1, chain: str = "consensus") -> list[dict]:
    rng = np.random.default_rng(seed)
    return [
        bt_row(chain, d * per_day + i, int(rng.gamma(2, 3000)) - 500 * (i % 50 == 0), START + d * DAY + i * (DAY // per_day), ingestion=1)
        for d in range(days) for i in range(per_day)
    ]


def _trailing(spark, root):
    return {(r.chain, r.day): r for r in block_summaries.trailing_block_times(block_summaries.read_summaries(spark, root), 30).collect()}


def test_windows_from_summaries_keep_the_rank_bound(spark, scratch):
    rows = [r for r in _blocks(45, 200) if r["date"].day != 15] + _blocks(2, 50, 2, "evm")
    block_summaries.add_block_times(bt_df(spark, rows), f"{scratch}/once")
    # The same blocks in parts that cut through hours, with copies written later and in later parts.
    for i in range(3):
        part = rows[i::3] + [dict(r, ingestion_ts_ms=9) for r in rows[: 1000 * i : 7]]
        block_summaries.add_block_times(bt_df(spark, part), f"{scratch}/parts")
    once, parts = _trailing(spark, f"{scratch}/once"), _trailing(spark, f"{scratch}/parts")
    assert set(once) == set(parts) == {(r["chain"], r["date"]) for r in rows}
    for key, got in itertools.chain(once.items(), parts.items()):
        window = sorted(r["delta_since_parent_ms"] for r in rows if r["chain"] == key[0] and 0 <= (key[1] - r["date"]).days < 30)
        n = len(window)
        assert (got.rows, got.max_ms, got.mean_ms) == (n, window[-1], pytest.approx(np.mean(window)))
        for q, value in ((0.5, got.p50_ms), (0.9, got.p90_ms), (0.99, got.p99_ms)):
            low, high = np.searchsorted(window, value, "left") + 1, np.searchsorted(window, value, "right")
            assert low <= high and low - 0.01 * n - 1 <= q * n <= high + 0.01 * n + 1


def test_adding_nothing_new_writes_no_summary(spark, scratch):
    for _ in range(2):
        block_summaries.add_block_times(bt_df(spark, _blocks(2, 60)), f"{scratch}/s")
    block_summaries.add_block_times(bt_df(spark, []), f"{scratch}/s")
    assert spark.read.parquet(f"{scratch}/s").count() == 48


def _cheapest(x, shortest=7):
    n = len(x)
    v = np.mean(np.diff(x) ** 2) / 2
    best = None
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= shortest:
                cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(edges)) + 3 * v * np.log(n) * (k + 1)
                if best is None or cost < best[0] - 1e-6:
                    best = (cost, edges[:-1])
    return best[1]


def test_segments_are_the_cheapest():
    rng = np.random.default_rng(4)
    found = set()
    for _ in range(40):
        n = rng.integers(14, 30)
        x = 6000 + rng.normal(0, 30, n) + 100 * rng.integers(0, 2) * (np.arange(n) > n // 2) - 90 * rng.integers(0, 2) * (np.arange(n) > 20)
        assert block_shifts.segments(x) == _cheapest(x)
        found.add(len(_cheapest(x)))
    assert found == {1, 2, 3}
    assert block_shifts.segments(np.full(60, 5999.9)) == [0]
    assert block_shifts.segments(np.array([1.0] * 13)) == block_shifts.segments(np.array([5.0])) == [0]


def test_planted_shifts_are_found_and_steady_chains_have_none(spark):
    rows = _blocks(60, 60, 5, "evm")
    for r in _blocks(60, 60, 6):
        rows.append(dict(r, delta_since_parent_ms=r["delta_since_parent_ms"] + 9000 * (r["date"].toordinal() % 60 > 40)))
    got = block_shifts.block_time_shifts(bt_df(spark, rows + rows[:50])).orderBy("chain", "first_day").collect()
    steady = [r for r in got if r.chain == "evm"]
    assert len(steady) == 1 and (steady[0].days, steady[0].change_ms) == (60, None)
    shifted = [r for r in got if r.chain == "consensus"]
    assert len(shifted) > 1 and sum(r.days for r in shifted) == 60
    for r in shifted:
        assert len({d.toordinal() % 60 > 40 for d in (r.first_day, r.last_day)}) == 1
