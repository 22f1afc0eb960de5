"""Linking, reorg edges, conflicts, timestamps, digests and enrichment on hand-built blocks.

Blocks, stakes, bundles and events built here are made up for the tests.
"""

from __future__ import annotations

from builders import chain_rows, epoch_completed, event, h, raw_block, raw_df, rgtr, ts_ext

from chainlens.operators import blocks


def _linked(spark, rows):
    df = blocks.linked_blocks(blocks.block_records(raw_df(spark, rows)))
    return {r["block_number"]: r["delta_since_parent_ms"] for r in df.collect()}


def test_first_block_and_reorg_edge(spark):
    rows = chain_rows("consensus", "c", [0, 6, 13, 19, 24], wrong_parent={3})
    assert _linked(spark, rows) == {2: 6000, 4: 6000, 5: 5000}
    edges = blocks.reorg_edges(raw_df(spark, rows)).collect()
    assert [(e["block_number"], e["prev_hash"]) for e in edges] == [(3, h("c", 2))]


def test_exact_repeats_count_once_and_negative_deltas_stay(spark):
    rows = chain_rows("evm", "d", [10, 9, 12])
    assert _linked(spark, rows + rows[:2]) == {2: -1000, 3: 3000}


def test_conflicted_height_yields_no_rows(spark):
    rows = chain_rows("consensus", "c", [0, 6, 12, 18])
    sibling = raw_block("consensus", 3, h("s", 3), h("c", 2), ts_ms=12500)
    got = _linked(spark, rows + [sibling])
    # Height 3 holds two hashes: neither it nor the block above it links.
    assert got == {2: 6000}
    bad = blocks.validate_raw_blocks(raw_df(spark, rows + [sibling, sibling])).collect()
    assert sorted((r["hash"], r["reason"]) for r in bad) == sorted(
        [(h("c", 3), "conflicting_hash"), (h("s", 3), "conflicting_hash")]
    )
    sib = {r["hash"]: (r["siblings"], r["has_child"]) for r in blocks.fork_siblings(raw_df(spark, rows + [sibling])).collect()}
    assert sib == {h("c", 3): (2, True), h("s", 3): (2, False)}


def test_missing_height_gives_no_delta(spark):
    rows = chain_rows("consensus", "c", [0, 6, 12, 18, 24])
    rows = [r for r in rows if r["block_number"] != 3]
    assert _linked(spark, rows) == {2: 6000, 5: 6000}


def test_timestamp_resolution(spark):
    rows = [
        raw_block("consensus", 1, h("c", 1), h("c", 0), extrinsics=[ts_ext("5"), ts_ext("9")], state=7),
        raw_block("consensus", 2, h("c", 2), h("c", 1), extrinsics=[], state=11),
        raw_block("consensus", 3, h("c", 3), h("c", 2),
                  extrinsics=[{"section": "timestamp", "method": "set", "args": []}], state=13),
        raw_block("consensus", 4, h("c", 4), h("c", 3), extrinsics=[ts_ext("0")], state=99),
        raw_block("consensus", 5, h("c", 5), h("c", 4), extrinsics=[ts_ext("0x1f")], state=17),
        raw_block("consensus", 6, h("c", 6), h("c", 5), extrinsics=[ts_ext("0x1f")], state=None),
    ]
    got = {r["block_number"]: (r["timestamp_ms"], r["source"])
           for r in blocks.resolve_timestamps(raw_df(spark, rows)).collect()}
    assert got == {
        1: (5, "extrinsic"),
        2: (11, "state"),
        3: (13, "state"),
        4: (0, "extrinsic"),
        5: (17, "state"),
        6: (None, "state"),
    }
    bad = blocks.validate_raw_blocks(raw_df(spark, rows)).collect()
    assert [(r["block_number"], r["reason"]) for r in bad] == [(6, "no_timestamp")]


def test_digest_link(spark):
    other = {"kind": "PreRuntime", "engine_id": "0x534c4f54", "data": "0xaa"}
    rows = [
        raw_block("evm", 1, h("d", 1), h("d", 0), ts_ms=1,
                  digests=[other, rgtr("0xABCDEF"), rgtr("0x123456")]),
        raw_block("evm", 2, h("d", 2), h("d", 1), ts_ms=2, digests=None),
        raw_block("evm", 3, h("d", 3), h("d", 2), ts_ms=3, digests=[]),
    ]
    got = {r["block_number"]: r["consensus_block_hash"]
           for r in blocks.domain_links_from_digest(raw_df(spark, rows)).collect()}
    assert got == {1: "0xabcdef", 2: None, 3: None}


def test_consensus_enrichment_counts_every_domain(spark):
    rows = [
        raw_block("consensus", 1, h("c", 1), h("c", 0), ts_ms=1, events=[]),
        raw_block("consensus", 2, h("c", 2), h("c", 1), ts_ms=2, events=[
            event("domains", "BundleStored", [0, "0x1", 5]),
            event("domains", "BundleStored", [3, "0x2", 6]),
            event("archive", "SegmentHeaderStored", [1]),
            event("Domains", "BundleStored", [0, "0x3", 7]),
        ]),
    ]
    got = {r["block_number"]: (r["contained_store_segment_headers"], r["bundle_count"])
           for r in blocks.consensus_enrichment(raw_df(spark, rows)).collect()}
    assert got == {1: (False, 0), 2: (True, 2)}


def test_height_gaps_across_buckets(spark):
    heights = [1, 2, 5, 6, 7, 20, 21, 40]
    rows = [raw_block("consensus", n, h("c", n), h("c", n - 1), ts_ms=n) for n in heights]
    rows += [raw_block("evm", 3, h("d", 3), h("d", 2), ts_ms=3)]
    for bucket in (4, 1 << 16):
        got = sorted(tuple(r) for r in blocks.height_gaps(raw_df(spark, rows), bucket_size=bucket).collect())
        assert got == [("consensus", 3, 4, 2), ("consensus", 8, 19, 12), ("consensus", 22, 39, 18)]


def test_reconcile_links(spark):
    rows = [
        raw_block("evm", 1, h("d", 1), h("d", 0), ts_ms=1, digests=[rgtr("0xAA")]),
        raw_block("evm", 2, h("d", 2).upper().replace("0X", "0x"), h("d", 1), ts_ms=2),
        raw_block("evm", 3, h("d", 3), h("d", 2), ts_ms=3),
        raw_block("evm", 4, h("d", 4), h("d", 3), ts_ms=4),
    ]
    mapping = spark.createDataFrame(
        [
            (h("d", 1), "0xbb", "index"),
            (h("d", 2), "0xCC", "index"),
            (h("d", 2), "0xcc", "scan"),
            (h("d", 3), "0xdd", "index"),
            (h("d", 3), "0xee", "scan"),
        ],
        "domain_hash string, consensus_block_hash string, source string",
    )
    got = {r["block_number"]: (r["resolved_link"], r["link_source"])
           for r in blocks.reconcile_links(raw_df(spark, rows), mapping).collect()}
    assert got == {1: ("0xaa", "digest"), 2: ("0xcc", "mapping"), 3: (None, "unresolved"), 4: (None, "unresolved")}


def test_epoch_event_positions(spark):
    from chainlens.operators import offline

    rows = [raw_block("consensus", 7, h("c", 7), h("c", 6), ts_ms=1, events=[
        event("balances", "Transfer", ["0x1", "0x2", 5]),
        epoch_completed(2, 41),
    ])]
    got = [tuple(r) for r in offline.epoch_events(raw_df(spark, rows)).collect()]
    assert got == [(7, h("c", 7), 1, 2, 41)]
