"""Reports whose rows are not fixed by SQL: samples and cross-checks between reports."""

from __future__ import annotations

from collections import Counter

import pytest

from chainlens import jobs, schemas
from chainlens.plans.backfill import offline_rows
from chainlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preview_rows_come_from_the_table(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = jobs.preview_blocks(spark, root).collect()
    table = Counter(tuple(r) for r in read_table(spark, root, "block_times").collect())
    assert len(got) == min(20, sum(table.values()))
    for row, n in Counter(tuple(r) for r in got).items():
        assert table[row] >= n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_offline_event_agreement_is_the_union_of_both_sides(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {(r["domain_id"], r["epoch_index"], r["operator_id"]): r for r in jobs.offline_event_agreement(spark, root).collect()}
    raw = read_table(spark, root, "raw_blocks").where(f"chain = '{schemas.CONSENSUS}'")
    chain = {}
    for r in sorted(offline_rows(raw, 0).collect(), key=lambda r: r["block_number"]):
        chain.setdefault((r["domain_id"], r["epoch_index"], r["operator_id"]), r["submitted_bundles"])
    ours = {(r["domain_id"], r["epoch_index"], r["operator_id"]): r["submitted_bundles"]
            for r in jobs.detect_offline(spark, root).collect()}
    assert set(got) == set(chain) | set(ours)
    for k, r in got.items():
        assert r["on_chain"] == (k in chain) and r["recomputed"] == (k in ours)
        assert r["chain_submitted"] == chain.get(k) and r["recomputed_submitted"] == ours.get(k)


def test_windowed_percentiles_on_odd_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    got = jobs.windowed_percentiles(spark, root).collect()
    one = jobs.load_block_times(spark, root).collect()
    by = {}
    for r in one:
        by.setdefault((r["chain"], r["timestamp_utc"].replace(minute=0, second=0, microsecond=0)), []).append(
            r["delta_since_parent_ms"]
        )
    assert {(g["chain"], g["window_start"]) for g in got} == set(by)
    for g in got:
        deltas = sorted(by[(g["chain"], g["window_start"])])
        n = len(deltas)
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            ranks = [i + 1 for i, d in enumerate(deltas) if d == g[col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
