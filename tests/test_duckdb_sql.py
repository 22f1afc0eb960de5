"""Every report with a DuckDB restatement matches it on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

import compare
from chainlens import duckdb_sql, jobs

NAMES = sorted(duckdb_sql.all_sql(with_write_time=True))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, compare.duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, tables, name):
    root, con = tables
    df = getattr(jobs, name)(spark, root)
    sql = duckdb_sql.sql_for(name)
    if name in duckdb_sql.WRITE_TIME:
        df = df.drop("ingestion_ts_ms")
        sql = f"SELECT * EXCLUDE (ingestion_ts_ms) FROM ({sql})"
    s_cols, s_rows = compare.spark_rows(df)
    d_cols, d_rows = compare.duck_rows(con, sql)
    assert s_cols == d_cols
    assert s_rows == d_rows, compare.diff(s_rows, d_rows)


def test_every_duckdb_sql_has_a_job():
    for name in NAMES:
        assert callable(getattr(jobs, name, None)), name


TIME_SENSITIVE = ["rolling_jitter", "offline_daily", "offline_by_hour", "hourly_connected_comparison",
                  "daily_domain_vs_consensus", "rolling_daily_avg", "compact_block_times", "backfill_offline_operators"]
