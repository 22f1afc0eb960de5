"""Outage reports and the bundle index against values worked out by hand.

Operators, blocks and bundles built here are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest
from builders import UTC, bt_df, bt_row, event, h, off_df, off_row, raw_block, raw_df

from chainlens.operators import bundle_reports, outages

CHECKS = (
    "domain_id bigint, epoch_index bigint, operator_id bigint, share double, submitted_bundles bigint, checked boolean, flagged boolean"
)
EPOCHS = (
    "domain_id bigint, epoch_index bigint, first_block bigint, last_block bigint, slots bigint, "
    "slot_probability_num bigint, slot_probability_den bigint"
)


def test_slowdown_of_a_half_silent_domain(spark):
    checks = spark.createDataFrame([(0, 1, 7, 0.5, 0, True, True), (0, 1, 8, 0.5, 50, True, False)], CHECKS)
    epochs = spark.createDataFrame([(0, 1, 1, 10, 100, 1, 1)], EPOCHS)
    r = outages.domain_slowdown(checks, epochs).first()
    assert (r.flagged_operators, r.flagged_share) == (1, 0.5)
    # Slots carry a bundle with chance 3/4 with both live, 1/2 with one.
    assert r.full_p_block == pytest.approx(0.75 / (1 / 6 + 5 / 6 * 0.75)) and r.live_p_block == pytest.approx(0.5 / (1 / 6 + 5 / 6 * 0.5))
    assert r.slowdown_ms == pytest.approx(6000 / r.live_p_block - 6000 / r.full_p_block)


def test_joint_outages_count_epochs_in_which_both_were_checked(spark):
    flagged = {1: (7, 8), 2: (7,), 3: (8,), 4: ()}
    rows = [(0, e, op, 0.1, 0, True, op in f) for e, f in flagged.items() for op in (7, 8, 9)]
    rows += [(0, 5, 7, 0.1, 0, True, True), (0, 5, 8, 0.1, 0, False, False), (1, 1, 9, 0.1, 0, True, True)]
    got = [tuple(r) for r in outages.joint_outages(spark.createDataFrame(rows, CHECKS)).collect()]
    assert got == [(0, 7, 8, 4, 2, 2, 1, 1.0, 1.0)]


def test_network_conditions_compare_hours(spark):
    hour = 3_600_000
    blocks = [bt_row("consensus", n, delta, n * hour, bundles=b) for n, delta, b in ((1, 6000, 2), (2, 9000, None), (3, 6000, 4))]
    events = [off_row(2, 0, op, 1, 20, 10, ts_ms=2 * hour) for op in (1, 2)] + [off_row(9, 0, 1, 1, 20, 10, ts_ms=9 * hour)]
    got = {r.condition: tuple(r)[1:] for r in outages.network_conditions(bt_df(spark, blocks), off_df(spark, events)).collect()}
    assert got["mean_delta_ms"] == got["max_delta_ms"] == (3, 9000.0, 6000.0, pytest.approx(1.0))
    assert got["bundles_per_block"][:3] == (3, 0.0, 3.0)
    same = outages.network_conditions(bt_df(spark, blocks[:1] * 2), off_df(spark, events)).collect()
    assert {tuple(r)[1:] for r in same} == {(1, None, 6000.0, None), (1, None, 2.0, None)}


def test_bundle_index_is_reconciled_with_the_chain(spark):
    stored = lambda *data: event("domains", "BundleStored", list(data))
    raw = raw_df(spark, [
        raw_block("consensus", 1, h("c", 1), h("c", 0), events=[stored(0, "0xAA", 7), stored(0, "0xbb", 7), stored(0, "0xcc", 7)]),
        raw_block("consensus", 2, h("c", 2), h("c", 1), events=[stored(0, "0xdd", 7)]),
        raw_block("consensus", 2, h("s", 2), h("c", 1)),
        raw_block("consensus", 3, h("c", 3), h("c", 2)),
    ])
    at = datetime.datetime.now(UTC)
    rows = [("0xaa", 1, 0, 7, at), ("0xaa", 1, 0, 7, at), ("0xbb", 3, 0, 7, at), ("0xdd", 2, 0, 7, at), ("0xee", 4, 0, 7, at), ("0xff", 3, 1, 8, at)]
    bundles = spark.createDataFrame(rows, "bundle_hash string, block_number bigint, domain_id bigint, operator_id bigint, observed_at timestamp")
    got = sorted(tuple(r) for r in bundle_reports.reconcile_bundle_index(raw, bundles).collect())
    assert got == [
        ("0xaa", 1, 0, 7, True, True, True),
        ("0xbb", 1, 0, 7, True, False, True),
        ("0xbb", 3, 0, 7, False, True, True),
        ("0xcc", 1, 0, 7, True, False, False),
        ("0xff", 3, 1, 8, False, True, False),
    ]
