"""Offline-event extraction, rounding, buckets, rolling windows and empty inputs.

Blocks, stakes, bundles and events built here are made up for the tests.
"""

from __future__ import annotations

import datetime

from builders import bt_df, bt_row, epoch_completed, h, off_df, off_row, operator_offline, raw_block, raw_df

from chainlens.operators import block_reports, offline_reports
from chainlens.plans.backfill import offline_rows

DAY_MS = 86_400_000


def test_epoch_lookup_and_shortfall(spark):
    rows = [
        # Two epoch events for domain 1: the first one counts.
        raw_block("consensus", 10, h("c", 10), h("c", 9), ts_ms=1000, events=[
            epoch_completed(1, 5), epoch_completed(1, 6), operator_offline(7, 1, 50, 100, 69),
        ]),
        # Only another domain's epoch: epoch 0.
        raw_block("consensus", 11, h("c", 11), h("c", 10), ts_ms=2000, events=[
            epoch_completed(2, 9), operator_offline(8, 1, 0, 0, 0),
        ]),
        # No epoch event: the offline event is dropped.
        raw_block("consensus", 12, h("c", 12), h("c", 11), ts_ms=3000, events=[
            operator_offline(9, 1, 1, 10, 5),
        ]),
        # 23 / 160 = 14.375 exactly: ties round away from zero.
        raw_block("consensus", 13, h("c", 13), h("c", 12), ts_ms=4000, events=[
            epoch_completed(3, 2), operator_offline(4, 3, 137, 160, 160),
        ]),
    ]
    got = {r["block_number"]: (r["epoch_index"], r["shortfall"], r["shortfall_pct"])
           for r in offline_rows(raw_df(spark, rows), 42).collect()}
    assert got == {10: (5, 19, 19.0), 11: (0, 0, 0.0), 13: (2, 23, 14.38)}


def test_conflicted_epoch_block_is_dropped(spark):
    ev = [epoch_completed(1, 5), operator_offline(7, 1, 1, 20, 10)]
    rows = [
        raw_block("consensus", 10, h("c", 10), h("c", 9), ts_ms=1000, events=ev),
        raw_block("consensus", 10, h("s", 10), h("c", 9), ts_ms=1000, events=[]),
    ]
    assert offline_rows(raw_df(spark, rows), 1).count() == 0


def test_bucket_edges(spark):
    rows = [off_row(i, 0, i, 5, 100, 100, pct=p) for i, p in enumerate([10.0, 25.0, 50.0, 75.0, 9.99])]
    got = {r["severity_bucket"]: r["event_count"] for r in offline_reports.shortfall_severity(off_df(spark, rows)).collect()}
    assert got == {"10-25% shortfall": 1, "25-50% shortfall": 1, "50-75% shortfall": 1,
                   "75%+ shortfall": 1, "0-10% shortfall": 1}
    rows = [off_row(i, 0, i, 10 - s, 40, 10) for i, s in enumerate([2, 5, 10, 11, 0, -1])]
    got = {r["miss_category"]: r["events"] for r in offline_reports.miss_categories(off_df(spark, rows)).collect()}
    assert got == {"marginal (1-2 bundles)": 3, "moderate (3-5 bundles)": 1,
                   "significant (6-10 bundles)": 1, "severe (10+ bundles)": 1}


def test_severity_shares_round_half_away(spark):
    # 1 of 8 events is 12.5 % exactly: 12.5 at 1 decimal, 12.50 at 2.
    rows = [off_row(i, 0, i, 0 if i == 0 else 5, 100, 10) for i in range(8)]
    got = {r["severity"]: r["pct"] for r in offline_reports.severity_with_offline(off_df(spark, rows)).collect()}
    assert got == {"0 bundles (offline)": 12.5, "< 10% shortfall": 87.5}


def test_rolling_daily_avg_skips_empty_days(spark):
    rows = [off_row(i, 0, i, 1, 10, 5, ts_ms=0) for i in range(2)]
    rows += [off_row(10 + i, 0, 10 + i, 1, 10, 5, ts_ms=19 * DAY_MS) for i in range(4)]
    got = [(r["daily_count"], r["rolling_7d_avg"])
           for r in offline_reports.rolling_daily_avg(off_df(spark, rows)).orderBy("day").collect()]
    assert got == [(2, 2.0), (4, 3.0)]


def test_repeated_offline_rows_keep_earliest_copy(spark):
    a = off_row(1, 0, 5, 1, 10, 5, ingestion=20)
    b = dict(off_row(1, 0, 5, 1, 10, 5, ingestion=10), shortfall_pct=99.0)
    got = offline_reports.offline_summary(off_df(spark, [a, b, a])).collect()[0]
    assert got["total_events"] == 1 and got["avg_shortfall_pct"] == 99.0


def test_operator_flag_streaks(spark):
    epochs = [1, 2, 3, 7, 8, 9, 0, 12]
    rows = [off_row(i, 0, 5, 1, 10, 5, epoch=e) for i, e in enumerate(epochs)]
    got = offline_reports.operator_flag_streaks(off_df(spark, rows)).collect()[0]
    assert (got["flagged_epochs"], got["longest_streak"], got["streak_start_epoch"]) == (7, 3, 1)


def test_distribution_of_no_rows_and_one_row(spark):
    empty = bt_df(spark, [])
    got = block_reports.block_time_stats(empty, exact=True).collect()
    assert len(got) == 1 and got[0]["rows"] == 0 and got[0]["mean_ms"] is None and got[0]["p50_ms"] is None
    one = bt_df(spark, [bt_row("consensus", 2, 6000, 6000)])
    got = block_reports.block_time_stats(one, exact=True).collect()[0]
    assert got["rows"] == 1 and got["stddev_ms"] is None and got["p99_ms"] == 6000.0


def test_approximate_percentiles_within_rank_error(spark, data_dir):
    from chainlens import jobs

    root = f"{data_dir}/sf0.01"
    got = jobs.block_time_stats(spark, root).collect()[0]
    one = jobs.load_block_times(spark, root)
    deltas = sorted(r[0] for r in one.where("chain = 'consensus'").select("delta_since_parent_ms").collect())
    n = len(deltas)
    assert got["rows"] == n
    for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
        v = got[col]
        ranks = [i + 1 for i, d in enumerate(deltas) if d == v]
        assert ranks, col
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, col


def test_windowed_percentiles_within_rank_error(spark, data_dir):
    from chainlens import jobs

    root = f"{data_dir}/sf0.01"
    got = jobs.windowed_percentiles(spark, root).collect()
    rows = jobs.load_block_times(spark, root).select("chain", "timestamp_utc", "delta_since_parent_ms").collect()
    by = {}
    for r in rows:
        t = r["timestamp_utc"].replace(minute=0, second=0, microsecond=0)
        by.setdefault((r["chain"], t), []).append(r["delta_since_parent_ms"])
    assert len(got) == len(by)
    for g in got:
        deltas = sorted(by[(g["chain"], g["window_start"])])
        n = len(deltas)
        assert g["rows"] == n and g["max_ms"] == deltas[-1]
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            ranks = [i + 1 for i, d in enumerate(deltas) if d == g[col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_midnight_rows_get_their_own_date(spark):
    rows = [bt_row("consensus", 2, 1, DAY_MS - 1, date=datetime.date(1970, 1, 1)),
            bt_row("consensus", 3, 2, DAY_MS + 1, date=datetime.date(1970, 1, 1))]
    from chainlens.plans.compaction import compacted_block_times

    got = {r["block_number"]: r["date"] for r in compacted_block_times(bt_df(spark, rows)).collect()}
    assert got == {2: datetime.date(1970, 1, 1), 3: datetime.date(1970, 1, 2)}


def test_rolling_jitter_by_hour_and_window_duration(spark):
    hour = 3_600_000
    rows = [bt_row("consensus", 2 + i, d, t) for i, (d, t) in enumerate([(10, 0), (30, 10), (50, 2 * hour), (70, 5 * hour)])]
    got = {r["hour"].hour: (r["rows"], r["rolling_mean_ms"])
           for r in block_reports.rolling_jitter(bt_df(spark, rows), grain="hour", periods=3).collect()}
    assert got == {0: (2, 20.0), 2: (1, 30.0), 5: (1, 70.0)}
    w = block_reports.windowed_percentiles(bt_df(spark, rows), duration="3 hours").collect()
    assert sorted((r["window_start"].hour, r["rows"]) for r in w) == [(0, 3), (3, 1)]


def test_sql_table_function_equals_dataframe_report(spark, data_dir):
    from chainlens import jobs
    from chainlens.sources.tables import read_table

    root = f"{data_dir}/sf0.01"
    bt = read_table(spark, root, "block_times")
    for lo, hi in [(100, 2_500_000), (None, 3_000_000), (None, None), (10**9, None)]:
        via_sql = jobs.block_time_stats_range(spark, root, lo, hi).collect()
        via_df = block_reports.block_time_stats(bt, start=lo, end=hi, exact=True).collect()
        assert [tuple(r) for r in via_sql] == [tuple(r) for r in via_df]
