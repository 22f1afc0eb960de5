"""Staged CSV batches against Python's own CSV reader. Batches built here are made up for the tests."""

from __future__ import annotations

import csv
import io

import pytest

from chainlens import jobs, schemas
from chainlens.sources.csv_import import import_staged_batches, read_staged_batches
from chainlens.sources.tables import read_table


def _plain(batches, dataset):
    """(key, ingestion time) of each row of whole lines, the earliest copy of each."""
    out = {}
    for content in {b.batch_id: b.content for b in batches if b.dataset == dataset}.values():
        header, *lines = list(csv.reader(io.StringIO(content, newline="")))
        for values in lines:
            if len(values) == len(header):
                row = dict(zip(header, values, strict=True))
                key = (row["chain"], row["hash"]) if dataset == "block_times" else (row["block_number"], row["domain_id"], row["operator_id"])
                out[key] = min(out.get(key, 1 << 62), int(row["ingestion_ts_ms"] or 1 << 61))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("dataset", ["block_times", "offline_operators"])
def test_rows_equal_a_plain_reader(spark, data_dir, folder, dataset):
    batches = read_table(spark, f"{data_dir}/{folder}", "csv_batches")
    keys = ["chain", "hash"] if dataset == "block_times" else schemas.OFFLINE_KEY
    got = read_staged_batches(batches, dataset).collect()
    assert {tuple(r[k] if dataset == "block_times" else str(r[k]) for k in keys) for r in got} == set(_plain(batches.collect(), dataset))
    assert all(r.timestamp_utc.timestamp() * 1000 == pytest.approx(r.timestamp_ms) for r in got if r.timestamp_utc and r.timestamp_ms)


def test_only_new_rows_are_imported(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    stored = {(r.chain, r.hash) for r in read_table(spark, root, "block_times").collect()}
    staged = _plain(read_table(spark, root, "csv_batches").collect(), "block_times")
    assert sorted((r.chain, r.hash) for r in jobs.import_csv_batches(spark, root).collect()) == sorted(set(staged) - stored)


def test_odd_batches(spark, scratch):
    contents = [
        'hash,chain,block_number,timestamp_ms,timestamp_utc\r\n"0x""a"",b","evm",5,86400000,"1970-01-02T00:00:00.000Z"\r\n"0xc","evm",,x,""\r\n',
        'chain,hash,block_number\n"evm","0xd",7\n"evm","0xe',
        "chain,hash\n", "", 'chain,hash\n"evm","0xc"',
    ]
    rows = [(i, "block_times", c) for i, c in enumerate(contents)] * 2 + [(9, "offline_operators", "block_number\n1\n"), (10, "block_times", None)]
    batches = spark.createDataFrame(rows, schemas.CSV_BATCHES)
    for _ in range(2):  # again, nothing is new
        got = import_staged_batches(batches, "block_times", f"{scratch}/bt").collect()
        assert sorted((r.hash, r.block_number, r.timestamp_ms, str(r.date)) for r in got if r.hash != "0xc") == [
            ('0x"a",b', 5, 86_400_000, "1970-01-02"), ("0xd", 7, None, "None"),
        ]
        assert len(got) == 3
