"""Readers, writers, CSV import, compaction and the quarantine split, in fresh folders.

Blocks, stakes, bundles and events built here are made up for the tests.
"""

from __future__ import annotations

import glob
import os

from builders import bt_df, bt_row, chain_rows, h, off_df, off_row, raw_block, raw_df
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.plans import compaction, quarantine
from chainlens.sources import csv_import, storage
from chainlens.sources.tables import read_block_times, read_cast, read_offline_operators

DAY_MS = 86_400_000


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_csv_batches_round_trip(spark, scratch):
    rows = [bt_row("consensus", 2, 6000, 6000, bundles=3, seg=True),
            bt_row("evm", 2, -5, 7000, link='0x"quoted",comma'),
            bt_row("evm", 3, 7, 8000, link=None)]
    df = bt_df(spark, rows)
    csv = f"{scratch}/csv"
    (df.drop("date").withColumn("timestamp_utc", F.date_format("timestamp_utc", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
     .repartition(2).write.option("header", "true").option("escape", '"').csv(csv))
    got = csv_import.import_csv(spark, csv, "block_times", f"{scratch}/bt")
    assert _rows(got, schemas.BLOCK_TIMES_COLUMNS) == _rows(df, schemas.BLOCK_TIMES_COLUMNS)


def test_read_cast_keeps_both_chains_columns(spark, scratch):
    root = f"{scratch}/mixed"
    c = bt_df(spark, [bt_row("consensus", 2, 1, 1, bundles=4, seg=False)]).drop("consensus_block_hash")
    d = bt_df(spark, [bt_row("evm", 2, 1, 1, link="0xab")]).drop("bundle_count", "contained_store_segment_headers")
    c.write.parquet(f"{root}/part=1")
    d.withColumn("timestamp_utc", F.col("timestamp_utc").cast("string")).write.parquet(f"{root}/part=2")
    got = {r["chain"]: r for r in read_cast(spark, root, schemas.BLOCK_TIMES).collect()}
    assert got["consensus"]["bundle_count"] == 4 and got["consensus"]["consensus_block_hash"] is None
    assert got["evm"]["consensus_block_hash"] == "0xab" and got["evm"]["timestamp_utc"] is not None


def test_compaction_replaces_only_after_the_new_dataset_is_complete(spark, scratch):
    root = f"{scratch}/bt"
    old = [bt_row("consensus", 2, 1, DAY_MS + 5, ingestion=5), bt_row("consensus", 2, 1, DAY_MS + 5, ingestion=3),
           bt_row("consensus", 3, 2, DAY_MS + 9, ingestion=3)]
    storage.write_block_times(bt_df(spark, old).withColumn("date", F.lit("1970-01-01").cast("date")), root)
    got = compaction.compact_block_times(spark, read_block_times(spark, root), root)
    assert _rows(got, ["block_number", "ingestion_ts_ms", "date"]) == sorted(
        [(2, 3, DAY_MS and __import__("datetime").date(1970, 1, 2)), (3, 3, __import__("datetime").date(1970, 1, 2))]
    )
    moved = glob.glob(f"{root}.replaced-*")
    assert len(moved) == 1 and os.path.isdir(moved[0])
    assert read_block_times(spark, moved[0]).count() == 3


def test_offline_compaction_keeps_earliest_copy(spark, scratch):
    rows = [off_row(5, 0, 1, 0, 10, 5, ingestion=9), off_row(5, 0, 1, 0, 10, 5, ingestion=2),
            off_row(6, 1, 1, 0, 10, 5, ts_ms=DAY_MS, ingestion=2)]
    got = compaction.compact_offline_operators(spark, off_df(spark, rows), f"{scratch}/off")
    assert _rows(got, ["block_number", "ingestion_ts_ms"]) == [(5, 2), (6, 2)]
    assert read_offline_operators(spark, f"{scratch}/off").count() == 2


def test_quarantine_split_writes_good_and_bad_apart(spark, scratch):
    rows = chain_rows("consensus", "c", [0, 6, 12])
    rows.append(raw_block("consensus", 2, h("s", 2), h("c", 1), ts_ms=7000))
    rows.append(raw_block("evm", 9, h("d", 9), h("d", 8), extrinsics=[]))
    fails = quarantine.split_raw_blocks(spark, raw_df(spark, rows), f"{scratch}/good", f"{scratch}/q")
    assert sorted((r["hash"], r["reason"]) for r in fails.collect()) == sorted(
        [(h("c", 2), "conflicting_hash"), (h("s", 2), "conflicting_hash"), (h("d", 9), "no_timestamp")]
    )
    good = spark.read.parquet(f"{scratch}/good").select("hash").collect()
    bad = spark.read.parquet(f"{scratch}/q/blocks").select("hash").collect()
    assert sorted(r[0] for r in good) == sorted([h("c", 1), h("c", 3)])
    assert len(bad) == 3


def test_json_dumps_read_like_parquet(spark, scratch):
    from chainlens.operators import blocks
    from chainlens.sources.tables import read_raw_blocks

    rows = chain_rows("consensus", "c", [0, 6, 13, 19], wrong_parent={3})
    rows += chain_rows("evm", "d", [1, 8])
    raw_df(spark, rows).write.json(f"{scratch}/dump")
    got = blocks.block_deltas(read_raw_blocks(spark, f"{scratch}/dump", fmt="json"))
    want = blocks.block_deltas(raw_df(spark, rows))
    cols = ["chain", "block_number", "delta_since_parent_ms"]
    assert _rows(got, cols) == _rows(want, cols) == [("consensus", 2, 6000), ("consensus", 4, 6000), ("evm", 2, 7000)]
    assert read_raw_blocks(spark, f"{scratch}/dump", chain="evm", fmt="json").count() == 2


def test_every_job_runs_on_empty_tables(spark, scratch):
    import inspect

    from chainlens import jobs

    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    names = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if f.__module__ == jobs.__name__ and not n.startswith("_")]
    for name in names:
        rows = getattr(jobs, name)(spark, scratch).collect()
        assert len(rows) <= 3, name
