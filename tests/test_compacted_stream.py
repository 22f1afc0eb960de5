"""A stream's table reads the same whether and whenever its files are replaced. All blocks are made up for the tests."""

from __future__ import annotations

import pytest
from builders import chain_rows

from chainlens import schemas
from chainlens.sources import storage
from chainlens.streaming import block_times_stream, compacted_stream
from chainlens.streaming.compacted_stream import read_compacted_block_times, stream_compacted_block_times


def _land(spark, rows, path):
    spark.createDataFrame(rows, schemas.RAW_BLOCKS).coalesce(1).write.parquet(path)


def _parts():
    blocks = chain_rows("consensus", "c", [6 * i for i in range(300)]) + chain_rows("evm", "d", [7 * i for i in range(120)])
    sibling = dict(blocks[24], hash="0x" + "5" * 64)  # lands when its height is long settled
    return [blocks[:150], blocks[150:250:2], blocks[151:250:2] + blocks[300:360], [sibling], blocks[250:300] + blocks[360:]]


def _rows(df):
    return sorted(tuple(r) for r in df.drop("ingestion_ts_ms").collect())


def test_readers_see_the_same_rows_throughout(spark, scratch, monkeypatch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    times, before_switch = {}, []
    write_text = storage.write_text

    def switch(*args):
        # Everything is written, but readers still see the state before.
        before_switch.append(_rows(read_compacted_block_times(spark, out)))
        write_text(*args)

    monkeypatch.setattr(storage, "write_text", switch)
    for i, part in enumerate(_parts()):
        _land(spark, part, f"{landing}/f{i}")
        block_times_stream.stream_block_times(spark, f"{landing}/*", f"{scratch}/plain", f"{scratch}/ck1", available_now=True).awaitTermination()
        stream_compacted_block_times(spark, f"{landing}/*", out, f"{scratch}/ck2", every=1, available_now=True).awaitTermination()
        want = _rows(block_times_stream.read_streamed_block_times(spark, f"{scratch}/plain"))
        got = read_compacted_block_times(spark, out)
        assert _rows(got) == want
        assert before_switch[-1] == want or i == 3  # the late sibling alone gives no new part
        for r in got.collect():
            assert times.setdefault((r.chain, r.block_number), r.ingestion_ts_ms) == r.ingestion_ts_ms
    assert len(before_switch) >= 3


def test_a_crash_before_the_switch_changes_nothing(spark, scratch, monkeypatch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"

    def run():
        stream_compacted_block_times(spark, f"{landing}/*", out, f"{scratch}/ck", every=1, available_now=True).awaitTermination()

    parts = _parts()
    _land(spark, parts[0], f"{landing}/f0")
    run()
    _land(spark, parts[1] + parts[2], f"{landing}/f1")
    with monkeypatch.context() as m:
        m.setattr(storage, "write_text", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            run()
    crashed = _rows(read_compacted_block_times(spark, out))
    run()  # the batch runs again
    assert _rows(read_compacted_block_times(spark, out)) == crashed
    assert len(crashed) == len({r[:2] for r in crashed}) == 249 + 59


def test_small_files_go_and_parts_stay_few(spark, scratch):
    out = f"{scratch}/out"
    blocks = chain_rows("consensus", "c", [6 * i for i in range(1000)])
    compaction = compacted_stream.Compaction(spark, out)
    write = block_times_stream._batch_writer(spark, out, f"{scratch}/state", 5000, compaction.append, lambda: compacted_stream._written(spark, out))
    for i in range(10):
        write(spark.createDataFrame(blocks[100 * i : 100 * i + 100], schemas.RAW_BLOCKS), i)
        compaction.tips["consensus"] = 100 * i + 100
        compaction.run(i)
        assert read_compacted_block_times(spark, out).count() == 100 * i + 99
    _, state = compacted_stream._state(spark, out)
    assert sum(n for _, n in state["parts"]) == 935 and len(state["parts"]) <= 4
    assert len(storage.file_names(spark, f"{out}/tail")) <= 3
    assert len(storage.file_names(spark, f"{out}/settled")) <= len(state["parts"]) + 3


def test_a_batch_lands_in_one_file_for_each_folder(spark, scratch, monkeypatch):
    monkeypatch.setattr(block_times_stream, "BUCKET", 100)
    _land(spark, chain_rows("consensus", "c", [6 * i for i in range(399)]), f"{scratch}/landing/f0")
    stream_compacted_block_times(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/ck", every=1, available_now=True).awaitTermination()
    folders = [f"{scratch}/ck_landed/landed/chain=consensus/height_bucket={b}" for b in range(4)]
    assert [len(storage.file_names(spark, f)) for f in folders] == [1, 1, 1, 1]
    assert read_compacted_block_times(spark, f"{scratch}/out").count() == 398
