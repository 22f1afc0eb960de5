"""The streaming jobs give the batch result across several files and a restart.

Blocks, stakes, bundles and events built here are made up for the tests.
"""

from __future__ import annotations

from builders import chain_rows

from chainlens import schemas
from chainlens.plans import backfill
from chainlens.streaming import block_times_stream, window_stream
from chainlens.streaming.block_times_stream import read_streamed_block_times


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, schemas.RAW_BLOCKS).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}"
    )


def test_stream_equals_batch_across_restart(spark, scratch):
    blocks = chain_rows("consensus", "c", [6 * i for i in range(30)], wrong_parent={12})
    blocks += chain_rows("evm", "d", [7 * i for i in range(20)])
    # Land out of order: later heights first, a block's parent in a later file.
    files = [blocks[10:30], blocks[30:50], blocks[0:10] + blocks[5:8]]
    landing = f"{scratch}/landing"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _land(spark, files[0], landing, "f0")
    q = block_times_stream.stream_block_times(spark, f"{landing}/*", out, ck, available_now=True)
    q.awaitTermination()
    for i, f in enumerate(files[1:], start=1):
        _land(spark, f, landing, f"f{i}")
    # Restart from the same checkpoint.
    q = block_times_stream.stream_block_times(spark, f"{landing}/*", out, ck, available_now=True)
    q.awaitTermination()
    got = read_streamed_block_times(spark, out)
    raw = spark.createDataFrame(blocks, schemas.RAW_BLOCKS)
    want = backfill.linked_rows_in_ranges(
        raw,
        [backfill.HeightRange("consensus", 30, 1, 30), backfill.HeightRange("evm", 20, 1, 20)],
        0,
    )
    cols = ["chain", "block_number", "hash", "timestamp_ms", "delta_since_parent_ms", "consensus_block_hash", "date"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in want.select(*cols).collect())
    assert a == b
    assert got.count() == got.dropDuplicates(["chain", "block_number"]).count()


def test_stream_windows_equal_batch_windows(spark, data_dir):
    from chainlens import jobs

    root = f"{data_dir}/sf0.01"
    got = jobs.stream_block_time_windows(spark, root)
    bt = jobs.load_block_times(spark, root)
    from pyspark.sql import functions as F

    from chainlens.functions import timeutil

    want = bt.groupBy("chain", timeutil.utc_hour_start(F.col("timestamp_utc")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("delta_since_parent_ms").alias("max_ms")
    )
    a = sorted(tuple(r) for r in got.select("chain", "window_start", "rows", "max_ms").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b


def test_window_streams_keep_a_chain_that_lands_later(spark, scratch):
    from builders import bt_row
    from pyspark.sql import functions as F

    from chainlens.functions import timeutil

    base = 1_700_000_000_000 - 1_700_000_000_000 % 3_600_000  # a made-up hour-aligned start
    rows = [bt_row("consensus", 2 + i, 1000 + i, base + i * 600_000, ingestion=1) for i in range(30)]
    rows.insert(20, dict(rows[17], ingestion_ts_ms=9))  # a re-ingested copy counts once
    late = [bt_row("evm", 2 + i, 2000 + i, base + i * 900_000, ingestion=1) for i in range(12)]
    landing, out, ck = f"{scratch}/bt", f"{scratch}/windows", f"{scratch}/ck"
    # All of one chain lands, and is consumed, before the first row of the other; its first hours come last.
    for i, part in enumerate([rows[10:20], rows[20:], late, rows[:10]]):
        spark.createDataFrame(part, schemas.BLOCK_TIMES).coalesce(1).write.parquet(f"{landing}/f{i}")
        window_stream.stream_block_time_windows(spark, f"{landing}/*", out, ck, available_now=True).awaitTermination()
    assert {tuple(r) for r in window_stream.late_rows(spark, out).collect()} == {("consensus", 10), ("evm", 0)}
    # Reported before the end: windows that each chain's watermark has passed.
    assert window_stream.read_windows(spark, out).count() == 3 + 1
    windows = window_stream.read_windows(spark, out, open_too=True)
    result = [tuple(r) for r in windows.select("chain", "window_start", "rows", "max_ms").collect()]
    bt = spark.createDataFrame(rows + late, schemas.BLOCK_TIMES).dropDuplicates(["chain", "hash"])
    want = bt.groupBy("chain", timeutil.utc_hour_start(F.col("timestamp_utc")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("delta_since_parent_ms").alias("max_ms")
    )
    assert sorted(result) == sorted(tuple(r) for r in want.collect()) and len(result) == 5 + 3


def test_repeated_parent_after_a_long_halt_writes_nothing_twice(spark, scratch):
    day = 86_400
    blocks = chain_rows("consensus", "c", [0, 6, 6 + 3 * day, 12 + 3 * day])
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    _land(spark, blocks, landing, "f0")
    block_times_stream.stream_block_times(spark, f"{landing}/*", out, ck, available_now=True).awaitTermination()
    # The block before the halt lands again in a later file.
    _land(spark, [blocks[1]], landing, "f1")
    block_times_stream.stream_block_times(spark, f"{landing}/*", out, ck, available_now=True).awaitTermination()
    got = read_streamed_block_times(spark, out)
    assert sorted(r["block_number"] for r in got.collect()) == [2, 3, 4]


def test_hold_back_waits_for_the_tip_and_sees_late_siblings(spark, scratch):
    blocks = chain_rows("consensus", "c", [6 * i for i in range(12)])
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"

    def run():
        q = block_times_stream.stream_block_times(spark, f"{landing}/*", out, ck, available_now=True)
        q.awaitTermination()
        return sorted(r["block_number"] for r in read_streamed_block_times(spark, out, hold_back=3).collect())

    _land(spark, blocks[:8], landing, "f0")
    assert run() == [2, 3, 4, 5]  # tip 8: heights up to 5 are shown
    # A late sibling at height 7 (made up for the test), within the hold-back: height 7
    # and its child are never shown.
    sibling = dict(blocks[6], hash="0x" + "5" * 64)
    _land(spark, [sibling], landing, "f1")
    _land(spark, blocks[8:], landing, "f2")
    assert run() == [2, 3, 4, 5, 6, 9]  # tip 12: heights up to 9 are shown; 7 and 8 stay out


def test_late_siblings_withdraw_rows_and_old_heights_cost_no_history(spark, scratch, monkeypatch):
    from chainlens.sources import storage

    monkeypatch.setattr(block_times_stream, "BUCKET", 10)
    blocks = chain_rows("consensus", "c", [6 * i for i in range(60)])
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    read, folders = [], storage.read_folders
    monkeypatch.setattr(storage, "read_folders", lambda *a: read.append(a[-1]) or folders(*a))
    # One old and one new height, and a late sibling (made up) of height 25.
    parts = [blocks[:4] + blocks[5:58], [blocks[4], blocks[58]], [dict(blocks[24], hash="0x" + "5" * 64)]]
    for i, part in enumerate(parts):
        _land(spark, part, landing, f"f{i}")
        block_times_stream.stream_block_times(spark, f"{landing}/*", out, ck, available_now=True).awaitTermination()
    assert read[1:] == [{0, 5, 6}, {2}]
    got = sorted(r["block_number"] for r in read_streamed_block_times(spark, out).collect())
    assert got == [n for n in range(2, 60) if n not in (25, 26)]


def test_a_repeated_batch_writes_nothing_twice(spark, scratch):
    raw = spark.createDataFrame(chain_rows("evm", "d", [7 * i for i in range(9)]), schemas.RAW_BLOCKS)
    out = f"{scratch}/out"
    for _ in range(2):  # the second writer stands for a restart after the batch was written but not yet recorded
        block_times_stream._batch_writer(spark, out, f"{scratch}/state", 100)(raw, 0)
    assert sorted(r["block_number"] for r in read_streamed_block_times(spark, out).collect()) == list(range(2, 10))


def test_catching_up_a_long_history_writes_few_files(spark, scratch, monkeypatch):
    from pathlib import Path

    monkeypatch.setattr(block_times_stream, "BUCKET", 10)
    monkeypatch.setattr(block_times_stream, "FOLDERS", 4)
    monkeypatch.setattr(block_times_stream, "WIDE", 5)
    blocks = chain_rows("consensus", "c", [6 * i for i in range(200)])
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    # A long history, then single new blocks and a late sibling (made up) of height 45.
    parts = [blocks[:150] + blocks[151:198], [blocks[150], blocks[198]], [dict(blocks[44], hash="0x" + "5" * 64)], [blocks[199]]]
    files = []
    for i, part in enumerate(parts):
        _land(spark, part, landing, f"f{i}")
        block_times_stream.stream_block_times(spark, f"{landing}/*", out, ck, available_now=True).awaitTermination()
        files.append(len(list(Path(f"{ck}_landed").rglob("*.parquet"))))
    # One file for each folder: four of 50 heights, then two, one and one of 10 heights.
    assert files == [4, 6, 7, 8]
    got = sorted(r["block_number"] for r in read_streamed_block_times(spark, out).collect())
    assert got == [n for n in range(2, 201) if n not in (45, 46)]
