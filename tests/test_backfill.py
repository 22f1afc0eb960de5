"""Incremental backfills, resume rules, confirmation depth, reruns and file layout.

Blocks, stakes, bundles and events built here are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from builders import chain_rows, epoch_completed, h, operator_offline, raw_block, raw_df

from chainlens.plans import backfill
from chainlens.plans.ranges import height_maxima, resolve_ranges
from chainlens.sources.tables import read_block_times, read_offline_operators


def test_resume_reads_the_block_below_start(spark, scratch):
    raw = raw_df(spark, chain_rows("consensus", "c", [6 * i for i in range(20)]))
    root = f"{scratch}/bt"
    # Heights 2-10 stored first.
    first = backfill.backfill_block_times(spark, raw, root, k=0, start=2, end=10, ingestion_ts_ms=1)
    assert sorted(r["block_number"] for r in first.collect()) == list(range(2, 11))
    # Resume after 10: adds 11-20 (11 links to the stored 10).
    second = backfill.backfill_block_times(spark, raw, root, k=0, ingestion_ts_ms=2)
    assert sorted(r["block_number"] for r in second.collect()) == list(range(11, 21))
    # A rerun adds nothing.
    third = backfill.backfill_block_times(spark, raw, root, k=0, ingestion_ts_ms=3)
    assert third.count() == 0
    # An explicit start below the stored maximum never appends a stored height twice.
    fourth = backfill.backfill_block_times(spark, raw, root, k=0, start=1, ingestion_ts_ms=4)
    assert fourth.count() == 0
    assert read_block_times(spark, root).count() == 19


def test_split_backfill_equals_single_run(spark, scratch):
    raw = raw_df(spark, chain_rows("consensus", "c", [6 * i + (i % 3) for i in range(40)])
                 + chain_rows("evm", "d", [7 * i for i in range(30)]))
    one = f"{scratch}/one"
    backfill.backfill_block_times(spark, raw, one, k=0, ingestion_ts_ms=1, lookback=10_000)
    split = f"{scratch}/split"
    backfill.backfill_block_times(spark, raw, split, k=0, end=17, ingestion_ts_ms=1, lookback=10_000)
    backfill.backfill_block_times(spark, raw, split, k=0, ingestion_ts_ms=1)
    cols = ["chain", "block_number", "hash", "delta_since_parent_ms", "date"]
    a = sorted(tuple(r) for r in read_block_times(spark, one).select(*cols).collect())
    b = sorted(tuple(r) for r in read_block_times(spark, split).select(*cols).collect())
    assert a == b and len(a) == 39 + 29


def test_confirmation_range_defaults(spark):
    raw = raw_df(spark, [raw_block("consensus", 10_000, h("c", 1), h("c", 0), ts_ms=1)])
    maxima = {r["chain"]: (r["tip_height"], r["_bt_max"]) for r in height_maxima(raw, None, None).collect()}
    r = resolve_ranges(maxima, ["consensus"], k=64, default_start=lambda e: max(1, e - 5000))["consensus"]
    assert (r.start, r.end) == (4936, 9936)


def test_holds_back_unconfirmed_heights_and_limits_file_rows(spark, scratch):
    raw = raw_df(spark, chain_rows("consensus", "c", [6 * i for i in range(120)]))
    root = f"{scratch}/bt"
    rows = backfill.backfill_block_times(spark, raw, root, k=64, ingestion_ts_ms=1, max_rows=10)
    assert sorted(r["block_number"] for r in rows.collect()) == list(range(2, 57))
    files = glob.glob(f"{root}/chain=consensus/date=*/*.parquet")
    assert files and all(pq.ParquetFile(f).metadata.num_rows <= 10 for f in files)


def test_rows_are_filed_under_their_own_utc_date(spark, scratch):
    day = 86_400
    raw = raw_df(spark, chain_rows("consensus", "c", [day - 12, day - 6, day, day + 6]))
    root = f"{scratch}/bt"
    backfill.backfill_block_times(spark, raw, root, k=0, ingestion_ts_ms=1)
    dates = sorted(os.path.basename(p) for p in glob.glob(f"{root}/chain=consensus/date=*"))
    assert dates == ["date=1970-01-01", "date=1970-01-02"]


def test_conflicted_heights_are_quarantined(spark, scratch):
    rows = chain_rows("consensus", "c", [0, 6, 12, 18, 24])
    rows.append(raw_block("consensus", 3, h("s", 3), h("c", 2), ts_ms=12_500))
    raw = raw_df(spark, rows)
    out = backfill.backfill_block_times(spark, raw, f"{scratch}/bt", k=0, ingestion_ts_ms=1,
                                        quarantine_root=f"{scratch}/q")
    assert sorted(r["block_number"] for r in out.collect()) == [2, 5]
    q = spark.read.parquet(f"{scratch}/q").collect()
    assert sorted(r["hash"] for r in q) == sorted([h("c", 3), h("s", 3)])


def test_a_conflict_at_the_top_is_quarantined_once(spark, scratch):
    rows = chain_rows("consensus", "c", [0, 6, 12])
    rows.append(raw_block("consensus", 3, h("s", 3), h("c", 2), ts_ms=12_500))
    for run, added in ((1, 1), (2, 0)):
        out = backfill.backfill_block_times(spark, raw_df(spark, rows), f"{scratch}/bt", k=0, ingestion_ts_ms=run,
                                            quarantine_root=f"{scratch}/q")
        assert out.count() == added
        assert spark.read.parquet(f"{scratch}/q").count() == 2


def test_offline_backfill_resumes_and_reruns_add_nothing(spark, scratch):
    rows = []
    for n in range(1, 201):
        ev = [epoch_completed(0, n), operator_offline(n, 0, 1, 20, 10)] if n % 10 == 0 else []
        rows.append(raw_block("consensus", n, h("c", n), h("c", n - 1), ts_ms=n * 6000, events=ev))
    raw = raw_df(spark, rows)
    root = f"{scratch}/off"
    a = backfill.backfill_offline_operators(spark, raw, root, k=64, end=100, ingestion_ts_ms=1)
    assert sorted(r["block_number"] for r in a.collect()) == list(range(10, 101, 10))
    b = backfill.backfill_offline_operators(spark, raw, root, k=64, ingestion_ts_ms=2)
    assert sorted(r["block_number"] for r in b.collect()) == list(range(110, 131, 10))
    assert backfill.backfill_offline_operators(spark, raw, root, k=64, ingestion_ts_ms=3).count() == 0
    assert read_offline_operators(spark, root).count() == 13
