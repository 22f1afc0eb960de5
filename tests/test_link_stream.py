"""Links settle the same way in whatever order blocks and mapping rows arrive.

Blocks and links here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from builders import h, raw_block, rgtr

from chainlens import schemas
from chainlens.operators.blocks import reconcile_links
from chainlens.streaming.link_stream import read_settled_links, stream_link_settlement


def _rows():
    blocks, links = [], []
    for n in range(40):
        digests = [rgtr(h("A", n))] if n % 3 == 0 else None
        blocks.append(raw_block("evm", n, h("d", n), h("d", n - 1), ts_ms=n, digests=digests))
        if n % 5:
            links.append((h("d", n).upper().replace("0X", "0x"), h("A", n), "index"))
        if n % 7 == 1:
            links.append((h("d", n), h("a", n), "repeat"))
        if n % 11 == 1:
            links.append((h("d", n), h("b", n), "other"))
    blocks += blocks[5:9] + [raw_block("consensus", 1, h("c", 1), h("c", 0), ts_ms=1)]
    return blocks, links + [(h("e", 1), h("a", 1), "no such block")]


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_any_order_gives_the_batch_result(spark, scratch, seed):
    blocks, links = _rows()
    want = reconcile_links(spark.createDataFrame(blocks, schemas.RAW_BLOCKS), spark.createDataFrame(links, schemas.DOMAIN_LINKS))
    if seed:
        random.Random(seed).shuffle(blocks)
        random.Random(seed).shuffle(links)
    # Each round lands some files and restarts from the checkpoint; without a seed all blocks come long before their links.
    late = [r for r in links if r[2] == "other"]
    parts = [(blocks, []), ([], [r for r in links if r not in late]), ([], late)] if seed is None else [(blocks[i::3], links[i::3]) for i in range(3)]
    out, ck = f"{scratch}/links", f"{scratch}/ck"
    for name, schema in (("raw", schemas.RAW_BLOCKS), ("map", schemas.DOMAIN_LINKS)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}/empty")
    for i, (b, m) in enumerate(parts):
        for name, rows, schema in (("raw", b, schemas.RAW_BLOCKS), ("map", m, schemas.DOMAIN_LINKS)):
            if rows:
                spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/{name}/f{i}")
        stream_link_settlement(spark, f"{scratch}/raw/*", f"{scratch}/map/*", out, ck, available_now=True).awaitTermination()
        sources = {r.hash: r.link_source for r in read_settled_links(spark, out).collect()}
        if seed is None and i < 2:
            # Known to one value only after the second round; a later, different one unsettles it again.
            assert sources[h("d", 1)] == ("unresolved", "mapping")[i]
    got = read_settled_links(spark, out)
    assert got.columns == want.columns
    key = lambda r: r[1]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
