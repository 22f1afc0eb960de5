"""Single-chain backfills and the scheduled refresh. All blocks here are made up for the tests."""

from __future__ import annotations

from builders import chain_rows, epoch_completed, event, h, operator_offline, raw_block, raw_df, rgtr
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.plans import backfill, refresh
from chainlens.plans.ranges import near_heights


def test_one_chain_resumes_with_its_own_depth(spark, scratch):
    blocks = chain_rows("consensus", "c", [6 * i for i in range(60)]) + chain_rows("evm", "d", [7 * i for i in range(90)])
    root = f"{scratch}/bt"
    resume = lambda rows, **kw: sorted(r.block_number for r in backfill.resume_chain(spark, raw_df(spark, rows), root, **kw).collect())
    assert resume(blocks[:40]) == list(range(2, 29))
    assert resume(blocks) == list(range(29, 49))
    assert resume(blocks) == []
    assert resume(blocks, chain="evm", k=80) == list(range(2, 11))
    assert resume(blocks, start=40, end=55) == list(range(49, 56))
    assert resume(blocks, start=9, end=8) == []


def test_segment_headers_are_found_in_the_named_section(spark, scratch):
    rows = chain_rows("consensus", "c", [0, 6, 12])
    rows[1]["events"] = [event("archive", "SegmentHeaderStored", [])]
    rows[2]["events"] = [event("storage", "SegmentHeaderStored", [])]
    for section, want in (("archive", {2: True, 3: False}), ("storage", {2: False, 3: True})):
        got = backfill.resume_chain(spark, raw_df(spark, rows), f"{scratch}/{section}", k=0, segment_section=section)
        assert {r.block_number: r.contained_store_segment_headers for r in got.collect()} == want


def test_conditions_hold_near_scattered_heights_only(spark):
    chains = [("consensus", n) for n in (5, 6, 7, 1000)] + [("evm", 4)]
    condition = near_heights(spark.createDataFrame(chains, "chain string, block_number bigint"))
    every = spark.range(1100).select(F.explode(F.array(F.lit("consensus"), F.lit("evm"))).alias("chain"), F.col("id").alias("block_number"))
    assert {tuple(r) for r in every.where(condition).collect()} == set(chains)
    assert every.where(near_heights(every.limit(0))).count() == 0


def test_offline_backfill_reads_times_near_epoch_blocks_only(spark, scratch, monkeypatch):
    rows = chain_rows("consensus", "c", [6 * i for i in range(400)])
    rows[199]["events"] = [epoch_completed(0, 7), operator_offline(3, 0, 1, 20, 10)]
    seen = []
    monkeypatch.setattr(backfill, "near_heights", lambda heights: seen.append(near_heights(heights)) or seen[-1])
    got = backfill.offline_rows(raw_df(spark, rows), 5).collect()
    assert [(r.block_number, r.timestamp_ms, r.epoch_index, r.shortfall) for r in got] == [(200, 1_194_000, 7, 9)]
    assert raw_df(spark, rows).where(seen[0]).count() == 1


def _landed():
    """Both chains with a settled fork, a missing link that the mapping knows, and an offline event."""
    rows = chain_rows("consensus", "c", [6 * i for i in range(200)])
    rows.append(dict(rows[49], hash="0x" + "5" * 64))
    rows[99]["events"] = [epoch_completed(0, 7), operator_offline(3, 0, 1, 20, 10)]
    for n in range(1, 100):
        digest = None if n in (20, 30) else [rgtr(h("c", n))]
        rows.append(raw_block("evm", n, h("d", n), h("d", n - 1), ts_ms=7000 * n, digests=digest))
    return rows


def test_refresh_reports_what_it_did_and_reruns_add_nothing(spark, scratch):
    raw = raw_df(spark, _landed())
    mapping = spark.createDataFrame([(h("d", 20).upper(), h("C", 20), "index"), (h("d", 99), h("c", 99), "index")], schemas.DOMAIN_LINKS)
    run = lambda: {tuple(r) for r in refresh.refresh_datasets(spark, raw, mapping, f"{scratch}/data").collect()}
    # Heights 50 and 51 come from the fork; its lost block stays out.
    assert run() == {
        ("block_times", "consensus", 135, 2, 0, 1, 136), ("block_times", "evm", 34, 0, 1, 0, 35), ("offline_operators", "consensus", 1, 0, 0, 0, 100),
    }
    stored = refresh.read_dataset(spark, f"{scratch}/data", "block_times")
    links = {r.block_number: r.consensus_block_hash for r in stored.where("chain = 'evm'").collect()}
    assert (links[20], links[30], links[21]) == (h("c", 20), None, h("c", 21)) and stored.count() == 135 + 34
    assert run() == {
        ("block_times", "consensus", 0, 0, 0, 1, 136), ("block_times", "evm", 0, 0, 0, 0, 35), ("offline_operators", "consensus", 0, 0, 0, 0, 100),
    }
