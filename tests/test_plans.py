"""Physical plans: filters and column pruning reach the scan, no Python in batch plans,
and no block-level operator funnels rows into a single partition."""

from __future__ import annotations

import pytest

from chainlens import duckdb_sql, jobs

BATCH_REPORTS = sorted(
    set(duckdb_sql.all_sql())
    | {"block_time_stats", "windowed_percentiles", "preview_blocks", "size_slot_probability"}
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_block_time_stats_pushes_filter_and_prunes_columns(spark, data_dir):
    df = jobs.block_time_stats(spark, f"{data_dir}/sf0.01")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(chain), EqualTo(chain,consensus)]" in plan
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read == "struct<chain:string,hash:string,delta_since_parent_ms:bigint,ingestion_ts_ms:bigint>"


def test_range_bounds_reach_the_scan(spark, data_dir):
    from chainlens.operators.block_reports import block_time_stats
    from chainlens.sources.tables import read_table

    df = block_time_stats(read_table(spark, f"{data_dir}/sf0.01", "block_times"), start=100, end=2500000, exact=True)
    plan = _plan(df)
    assert "GreaterThanOrEqual(block_number,100)" in plan and "LessThanOrEqual(block_number,2500000)" in plan


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_udf_in_batch_plans(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("name", ["reorg_edges", "fork_siblings", "resolve_timestamps", "consensus_enrichment",
                                  "connected_blocks", "label_connectivity", "consensus_window", "height_gaps",
                                  "load_block_times", "epoch_events", "offline_events"])
def test_block_operators_never_use_a_single_partition(spark, data_dir, name):
    lines = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only one-row partial aggregates may meet in one partition.
            assert "HashAggregate(keys=[]" in lines[i + 1] and "partial_" in lines[i + 1], line


def test_linking_is_one_shuffle_of_narrow_rows(spark, data_dir):
    from chainlens.operators import blocks
    from chainlens.sources.tables import read_table

    raw = read_table(spark, f"{data_dir}/sf0.001", "raw_blocks")
    plan = _plan(blocks.block_deltas(raw))
    # Copies collapse in the partial collect_set; the grouping by height is the only exchange.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Window" not in plan
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "events" in read and "digest_logs" in read and "extrinsics" in read


@pytest.mark.parametrize(
    "name, column",
    [
        ("ingest_summary", "events"),
        ("epoch_events", "events"),
        ("offline_events", "events"),
        ("consensus_enrichment", "events"),
        ("domain_links_from_digest", "digest_logs"),
        ("reconcile_links", "digest_logs"),
        ("offline_event_agreement", "events"),
        ("operator_offline_history", "events"),
        ("reorg_edges", None),
        ("fork_siblings", None),
        ("height_gaps", None),
    ],
)
def test_raw_scans_read_only_the_nested_column_they_use(spark, data_dir, name, column):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    raw_scans = [s.split("\n")[0] for s in plan.split("ReadSchema: ")[1:] if "chain:string" in s.split("\n")[0]]
    assert raw_scans
    for schema in raw_scans:
        nested = {c for c in ("extrinsics", "events", "digest_logs") if f"{c}:" in schema}
        assert nested == ({column} if column else set()), schema


@pytest.mark.parametrize("name", ["block_time_stats", "offline_summary", "operator_flag_frequency",
                                  "detect_offline", "reorg_edges", "height_gaps"])
def test_aggregates_combine_map_side_before_shuffling(spark, data_dir, name):
    lines = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    # Below at least one hash exchange sits a partial aggregate: copies and hot
    # keys collapse before rows cross the network.
    assert any("partial_" in lines[i + 1] or "partial_" in lines[i + 2] for i in exchanges)


def test_landing_quality_counts_without_expanding_rows(spark, data_dir):
    assert "Expand" not in _plan(jobs.landing_quality_daily(spark, f"{data_dir}/sf0.001"))
