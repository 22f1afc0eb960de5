"""Runnable reports and jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the tables as
`<name>.parquet` (raw_blocks, block_times, offline_operators, bundles,
operator_stakes, domain_epochs, domain_links, slot_targets) and returns a lazy
DataFrame. Jobs that write (backfills, compaction, quarantine, streams) write
under a fresh folder inside the session's shared work folder
(`spark.checkpoint.dir`) and return what they wrote; to write into a live
dataset, call the functions of `chainlens.plans` and `chainlens.streaming`
with its root instead. Every function here also runs from the command line:
`python -m chainlens NAME TABLES`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from chainlens import schemas
from chainlens.operators import (
    block_reports,
    block_shifts,
    block_summaries,
    blocks,
    branches,
    bundle_reports,
    cross_chain,
    flag_tests,
    offline,
    offline_reports,
    outages,
    stake,
)
from chainlens.plans import backfill, compaction, forks, quarantine, ranges, refresh, table_functions
from chainlens.sources import csv_import, storage
from chainlens.sources.tables import keep_first, read_cast, read_table, table_path
from chainlens.streaming import block_times_stream, compacted_stream, link_stream, window_stream


def _bt(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "block_times")


def _off(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offline_operators")


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_blocks")


# Block-time reports -------------------------------------------------------


def block_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Consensus block-time distribution with approximate percentiles."""
    return block_reports.block_time_stats(_bt(spark, root))


def block_time_stats_exact(spark: SparkSession, root: str) -> DataFrame:
    """Consensus block-time distribution with exact interpolated percentiles."""
    return block_reports.block_time_stats(_bt(spark, root), exact=True)


def domain_block_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Domain (evm) block-time distribution, exact percentiles, negative deltas included."""
    return block_reports.block_time_stats(_bt(spark, root), chain="evm", exact=True)


def preview_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Twenty stored block_times rows."""
    return block_reports.preview_blocks(_bt(spark, root))


def windowed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly block-time percentiles per chain."""
    return block_reports.windowed_percentiles(_bt(spark, root))


def rolling_jitter(spark: SparkSession, root: str) -> DataFrame:
    """Daily block-time mean and jitter per chain with a 7-day rolling mean."""
    return block_reports.rolling_jitter(_bt(spark, root))


def delta_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Block deltas above three times the 6 s target."""
    return block_reports.delta_outliers(_bt(spark, root))


def segment_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Consensus block times with and without a stored segment header."""
    return block_reports.segment_comparison(_bt(spark, root))


def validate_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per-chain delta sanity check against the 6 s target."""
    return block_reports.validate_deltas(_bt(spark, root))


def bundle_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Consensus blocks per bundle count."""
    return block_reports.bundle_count_histogram(_bt(spark, root))


# Cross-chain reports ------------------------------------------------------


def linked_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct consensus hashes domain blocks link to."""
    return cross_chain.linked_hashes(_bt(spark, root))


def connected_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Consensus blocks a domain block links to."""
    return cross_chain.connected_blocks(_bt(spark, root))


def unconnected_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Consensus blocks no domain block links to."""
    return cross_chain.unconnected_blocks(_bt(spark, root))


def consensus_window(spark: SparkSession, root: str) -> DataFrame:
    """Consensus blocks inside the connected height range."""
    return cross_chain.consensus_window(_bt(spark, root))


def label_connectivity(spark: SparkSession, root: str) -> DataFrame:
    """Every consensus block labelled connected or not_connected."""
    return cross_chain.label_connectivity(_bt(spark, root))


def domain_vs_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Why domain blocks are slower: consensus mean, p, implied and observed domain mean."""
    return cross_chain.domain_vs_consensus(_bt(spark, root))


def hourly_connected_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean and median delta of connected versus other consensus blocks."""
    return cross_chain.hourly_connected_comparison(_bt(spark, root))


def unconnected_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean delta of unconnected consensus blocks within the connected window."""
    return cross_chain.unconnected_avg(_bt(spark, root))


def cross_chain_latency(spark: SparkSession, root: str) -> DataFrame:
    """Domain timestamp minus linked consensus timestamp, as a distribution."""
    return cross_chain.cross_chain_latency(_bt(spark, root))


def dataset_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Height and time range of the connected data."""
    return cross_chain.dataset_bounds(_bt(spark, root))


def daily_domain_vs_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Daily trend of the domain-versus-consensus comparison."""
    return cross_chain.daily_domain_vs_consensus(_bt(spark, root))


def domain_gap_interval(spark: SparkSession, root: str) -> DataFrame:
    """Observed minus implied domain block time, with a 95% interval over resampled days."""
    return cross_chain.domain_gap_interval(_bt(spark, root))


def trailing_block_times(spark: SparkSession, root: str) -> DataFrame:
    """Block-time percentiles of each day's last 30 days, from stored hourly summaries."""
    summaries = f"{storage.new_run_dir(spark, 'trailing_block_times')}/hours"
    block_summaries.add_block_times(_bt(spark, root), summaries)
    return block_summaries.trailing_block_times(block_summaries.read_summaries(spark, summaries))


def block_time_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each chain's typical block time changed for good, and what it was in between."""
    return block_shifts.block_time_shifts(_bt(spark, root))


# Raw-block operators ------------------------------------------------------


def resolve_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Resolved timestamp and its source for every landed block."""
    return blocks.resolve_timestamps(_raw(spark, root))


def consensus_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Segment-header flag and bundle count of every consensus block."""
    return blocks.consensus_enrichment(_raw(spark, root))


def domain_links_from_digest(spark: SparkSession, root: str) -> DataFrame:
    """Consensus hash each domain block's digest points to."""
    return blocks.domain_links_from_digest(_raw(spark, root))


def reconcile_links(spark: SparkSession, root: str) -> DataFrame:
    """Domain links from the digest, else from the side mapping, else unresolved."""
    return blocks.reconcile_links(_raw(spark, root), read_table(spark, root, "domain_links"))


def reorg_edges(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose parent is not the block landed below them."""
    return blocks.reorg_edges(_raw(spark, root))


def fork_siblings(spark: SparkSession, root: str) -> DataFrame:
    """Blocks sharing a height with another hash."""
    return blocks.fork_siblings(_raw(spark, root))


def canonical_chain(spark: SparkSession, root: str) -> DataFrame:
    """Every landed block, whether it is on its chain's final branch, and how far it is off it."""
    return branches.canonical_chain(read_table(spark, root, "head_arrivals"))


def reorg_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a chain's head to another branch, with the number of blocks given up."""
    return branches.reorg_history(read_table(spark, root, "head_arrivals"))


def height_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing height ranges per chain."""
    return blocks.height_gaps(_raw(spark, root))


def epoch_transition_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Consensus blocks that complete a domain epoch."""
    return offline.epoch_transition_blocks(_raw(spark, root))


def epoch_events(spark: SparkSession, root: str) -> DataFrame:
    """Every domain-epoch-completed event as a flat row."""
    return offline.epoch_events(_raw(spark, root))


def offline_events(spark: SparkSession, root: str) -> DataFrame:
    """Every operator-offline event as a flat row."""
    return offline.offline_events(_raw(spark, root))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Event totals an offline ingest would report."""
    return offline.ingest_summary(_raw(spark, root))


# Offline reports ----------------------------------------------------------


def offline_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers of stored offline events."""
    return offline_reports.offline_summary(_off(spark, root))


def offline_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """Offline events per domain."""
    return offline_reports.offline_by_domain(_off(spark, root))


def offline_daily(spark: SparkSession, root: str) -> DataFrame:
    """Offline events per UTC day."""
    return offline_reports.offline_daily(_off(spark, root))


def operator_flag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Most flagged operators with shortfall totals."""
    return offline_reports.operator_flag_frequency(_off(spark, root))


def operator_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-operator production when flagged."""
    return offline_reports.operator_performance(_off(spark, root))


def operator_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Rounded leaderboard of flagged operators."""
    return offline_reports.operator_leaderboard(_off(spark, root))


def shortfall_severity(spark: SparkSession, root: str) -> DataFrame:
    """Events per shortfall-percentage bucket."""
    return offline_reports.shortfall_severity(_off(spark, root))


def severity_with_offline(spark: SparkSession, root: str) -> DataFrame:
    """Severity buckets with silent operators first."""
    return offline_reports.severity_with_offline(_off(spark, root))


def production_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Events per submitted share of expected bundles."""
    return offline_reports.production_buckets(_off(spark, root))


def miss_categories(spark: SparkSession, root: str) -> DataFrame:
    """Events per absolute shortfall bucket."""
    return offline_reports.miss_categories(_off(spark, root))


def shortfall_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Events per exact shortfall."""
    return offline_reports.shortfall_histogram(_off(spark, root))


def threshold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean detection parameters, unrounded."""
    return offline_reports.threshold_summary(_off(spark, root))


def threshold_summary_rounded(spark: SparkSession, root: str) -> DataFrame:
    """Mean detection parameters, rounded to 1 decimal."""
    return offline_reports.threshold_summary_rounded(_off(spark, root))


def offline_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Offline events per UTC hour of day."""
    return offline_reports.offline_by_hour(_off(spark, root))


def rolling_daily_avg(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts with a rolling mean over the last seven event days."""
    return offline_reports.rolling_daily_avg(_off(spark, root))


def recent_offline_events(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most recent offline events."""
    return offline_reports.recent_offline_events(_off(spark, root))


def recent_offline_brief(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most recent offline events, eight columns."""
    return offline_reports.recent_offline_brief(_off(spark, root))


def operator_flag_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive flagged epochs per operator and domain."""
    return offline_reports.operator_flag_streaks(_off(spark, root))


def offline_recurrence(spark: SparkSession, root: str) -> DataFrame:
    """How many operators were flagged again, for any two months."""
    return offline_reports.offline_recurrence(_off(spark, root))


# Incremental jobs, compaction and SQL ------------------------------------


def _glob_of(path: str) -> str:
    """A glob matching exactly `path`, so a single landed file can be read as a stream."""
    return f"{path[:-1]}[{path[-1]}]"


def confirmed_range(spark: SparkSession, root: str) -> DataFrame:
    """Tip, end, stored maximum and next start per ingest job and chain."""
    return ranges.confirmed_range(spark, _raw(spark, root), _bt(spark, root), _off(spark, root))


def backfill_block_times(spark: SparkSession, root: str) -> DataFrame:
    """Append new block_times rows after the stored ones; returns the appended rows."""
    run = storage.new_run_dir(spark, "backfill_block_times")
    return backfill.backfill_block_times(
        spark,
        _raw(spark, root),
        f"{run}/block_times",
        stored=_bt(spark, root),
        quarantine_root=f"{run}/quarantine",
    )


def resume_chain_backfill(spark: SparkSession, root: str, chain: str = schemas.CONSENSUS, k: int = 12) -> DataFrame:
    """Append one chain's new block_times rows, from where it stopped; returns the appended rows."""
    run = storage.new_run_dir(spark, "resume_chain_backfill")
    return backfill.resume_chain(spark, _raw(spark, root), f"{run}/block_times", chain, stored=_bt(spark, root), k=k)


def refresh_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Bring block_times, its links and offline_operators up to date; returns what was added, filled and held back."""
    return refresh.refresh_datasets(
        spark, _raw(spark, root), read_table(spark, root, "domain_links"), storage.new_run_dir(spark, "refresh_datasets"),
        _bt(spark, root), _off(spark, root),
    )


def backfill_chain_slice(
    spark: SparkSession,
    root: str,
    chain: str = schemas.EVM,
    start_time: str = "2024-05-29T08:03:00+00:00",
    block_count: int = 2_000_000,
    stored_name: str = "domain-evm",
) -> DataFrame:
    """Backfill one chain over its own range and file it under a chosen name; returns the appended rows."""
    run = storage.new_run_dir(spark, "backfill_chain_slice")
    start = datetime.datetime.fromisoformat(start_time)
    return backfill.backfill_chain(
        spark, _raw(spark, root), f"{run}/block_times", chain, start, block_count, stored_name, stored=_bt(spark, root)
    )


def settle_forked_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Recover block_times rows at forked heights that later blocks have settled; returns the appended rows."""
    run = storage.new_run_dir(spark, "settle_forked_blocks")
    return forks.settle_forked_blocks(
        spark, _raw(spark, root), f"{run}/block_times", f"{run}/forks", stored=_bt(spark, root),
        quarantine_root=f"{run}/quarantine",
    )


def backfill_offline_operators(spark: SparkSession, root: str) -> DataFrame:
    """Append new offline_operators rows after the stored ones; returns the appended rows."""
    run = storage.new_run_dir(spark, "backfill_offline_operators")
    return backfill.backfill_offline_operators(
        spark, _raw(spark, root), f"{run}/offline_operators", stored=_off(spark, root)
    )


def load_block_times(spark: SparkSession, root: str) -> DataFrame:
    """Stored block_times under the declared schema, one row per (chain, hash), earliest copy."""
    bt = read_cast(spark, table_path(root, "block_times"), schemas.BLOCK_TIMES)
    return keep_first(bt, ["chain", "hash"], ["ingestion_ts_ms"])


def load_offline_operators(spark: SparkSession, root: str) -> DataFrame:
    """Stored offline_operators under the declared schema, one row per event, earliest copy."""
    off = read_cast(spark, table_path(root, "offline_operators"), schemas.OFFLINE_OPERATORS)
    return keep_first(off, schemas.OFFLINE_KEY, ["ingestion_ts_ms"])


def validate_raw_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks to quarantine, with the reason; good and quarantined blocks are written apart."""
    run = storage.new_run_dir(spark, "validate_raw_blocks")
    return quarantine.split_raw_blocks(spark, _raw(spark, root), f"{run}/good", f"{run}/quarantine")


def import_csv_batches(spark: SparkSession, root: str) -> DataFrame:
    """Import the staged CSV batches of both datasets, less what is stored already; returns the new block_times rows."""
    run, batches = storage.new_run_dir(spark, "import_csv_batches"), read_table(spark, root, "csv_batches")
    csv_import.import_staged_batches(batches, "offline_operators", f"{run}/offline_operators", stored=_off(spark, root))
    return csv_import.import_staged_batches(batches, "block_times", f"{run}/block_times", stored=_bt(spark, root))


def compact_block_times(spark: SparkSession, root: str) -> DataFrame:
    """The stored block_times rewritten once per block under each row's UTC date."""
    run = storage.new_run_dir(spark, "compact_block_times")
    return compaction.compact_block_times(spark, _bt(spark, root), f"{run}/block_times")


def compact_offline_operators(spark: SparkSession, root: str) -> DataFrame:
    """The stored offline_operators rewritten once per event under each row's UTC date."""
    run = storage.new_run_dir(spark, "compact_offline_operators")
    return compaction.compact_offline_operators(spark, _off(spark, root), f"{run}/offline_operators")


def block_time_stats_range(spark: SparkSession, root: str, start_block: int | None = 100,
                           end_block: int | None = 2_500_000) -> DataFrame:
    """The consensus block-time report from the SQL table function, within height bounds."""
    view = "chainlens_block_times"
    _bt(spark, root).createOrReplaceTempView(view)
    name = table_functions.register_block_time_stats(spark, view)
    args = ", ".join("NULL" if v is None else str(int(v)) for v in (start_block, end_block))
    return spark.sql(f"SELECT * FROM {name}({args})")


# Stake model ---------------------------------------------------------------


def _stake_inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "bundles"),
        read_table(spark, root, "operator_stakes"),
        read_table(spark, root, "domain_epochs"),
    )


def operator_epoch_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every operator-epoch with expected and required bundles and whether it is flagged."""
    return stake.operator_epoch_checks(*_stake_inputs(spark, root))


def detect_offline(spark: SparkSession, root: str) -> DataFrame:
    """Operator-epochs flagged offline at the 1% false-positive target."""
    return stake.detect_offline(*_stake_inputs(spark, root))


def flag_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-domain share of checked operator-epochs that were flagged."""
    return stake.flag_rate(*_stake_inputs(spark, root))


def flag_rate_significance(spark: SparkSession, root: str) -> DataFrame:
    """Per domain, whether chance alone explains the number of flagged operator-epochs."""
    return flag_tests.flag_rate_significance(operator_epoch_checks(spark, root), read_table(spark, root, "domain_epochs"))


def offline_hour_test(spark: SparkSession, root: str) -> DataFrame:
    """Per domain, whether operators are flagged at certain hours of the day more often than chance explains."""
    return flag_tests.offline_hour_test(operator_epoch_checks(spark, root), read_table(spark, root, "domain_epochs"))


def bundle_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Modelled chance that a slot and a block carry a bundle, per domain epoch."""
    _, st, ep = _stake_inputs(spark, root)
    return stake.bundle_coverage(st, ep)


def size_slot_probability(spark: SparkSession, root: str) -> DataFrame:
    """Smallest bundle slot probability reaching each target share, per domain epoch."""
    _, st, ep = _stake_inputs(spark, root)
    return stake.size_slot_probability(st, ep, read_table(spark, root, "slot_targets"))


def coverage_vs_observed(spark: SparkSession, root: str) -> DataFrame:
    """Modelled against observed share of bundle-carrying blocks, per domain epoch."""
    return stake.coverage_vs_observed(*_stake_inputs(spark, root))


def offline_event_agreement(spark: SparkSession, root: str) -> DataFrame:
    """The chain's own offline events against the recomputed detection."""
    chain_events = offline.offline_events_with_epoch(backfill.epoch_blocks(_raw(spark, root), timed=False))
    return stake.offline_event_agreement(chain_events, stake.detect_offline(*_stake_inputs(spark, root)))


def offline_domain_slowdown(spark: SparkSession, root: str) -> DataFrame:
    """Per domain epoch, how much its flagged operators slow the domain."""
    return outages.domain_slowdown(operator_epoch_checks(spark, root), read_table(spark, root, "domain_epochs"))


def operator_joint_outages(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of operators flagged together more often than chance would have it."""
    checks = f"{storage.new_run_dir(spark, 'operator_joint_outages')}/checks"
    operator_epoch_checks(spark, root).write.parquet(checks)
    return outages.joint_outages(spark.read.parquet(checks))


def offline_network_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Hourly offline events against consensus block times and bundle supply."""
    return outages.network_conditions(_bt(spark, root), _off(spark, root))


# Streams -------------------------------------------------------------------


def stream_block_times(spark: SparkSession, root: str) -> DataFrame:
    """Tail the landed raw blocks into a block_times root of the stream's own; returns its rows."""
    run = storage.new_run_dir(spark, "stream_block_times")
    q = block_times_stream.stream_block_times(
        spark,
        _glob_of(table_path(root, "raw_blocks")),
        f"{run}/block_times",
        f"{run}/checkpoint",
        available_now=True,
    )
    q.awaitTermination()
    return block_times_stream.read_streamed_block_times(spark, f"{run}/block_times")


def compact_stream_output(spark: SparkSession, root: str) -> DataFrame:
    """Tail the landed raw blocks into a table that is compacted while the stream runs; returns its rows."""
    run = storage.new_run_dir(spark, "compact_stream_output")
    path = _glob_of(table_path(root, "raw_blocks"))
    compacted_stream.stream_compacted_block_times(
        spark, path, f"{run}/block_times", f"{run}/checkpoint", every=1, available_now=True
    ).awaitTermination()
    return compacted_stream.read_compacted_block_times(spark, f"{run}/block_times")


def stream_block_time_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly block-time windows from block_times read as a stream, the newest ones included."""
    run = storage.new_run_dir(spark, "stream_block_time_windows")
    path = _glob_of(table_path(root, "block_times"))
    q = window_stream.stream_block_time_windows(spark, path, f"{run}/windows", f"{run}/checkpoint", available_now=True)
    q.awaitTermination()
    return window_stream.read_windows(spark, f"{run}/windows", open_too=True)


def stream_link_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Domain links settled while blocks and the side mapping arrive; returns their latest state."""
    run = storage.new_run_dir(spark, "stream_link_settlement")
    paths = [_glob_of(table_path(root, name)) for name in ("raw_blocks", "domain_links")]
    link_stream.stream_link_settlement(spark, *paths, f"{run}/links", f"{run}/checkpoint", available_now=True).awaitTermination()
    return link_stream.read_settled_links(spark, f"{run}/links")


# Bundle reports ------------------------------------------------------------


def late_bundle_observations(spark: SparkSession, root: str) -> DataFrame:
    """Per domain and day, how long after their consensus block the indexer saw bundles."""
    return bundle_reports.late_bundle_observations(read_table(spark, root, "bundles"), _raw(spark, root))


def operator_share_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per operator-epoch, bundle share against stake share."""
    return bundle_reports.operator_share_drift(*_stake_inputs(spark, root))


def link_source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per source of the side mapping, agreement of its links with the header digests."""
    return blocks.link_source_agreement(_raw(spark, root), read_table(spark, root, "domain_links"))


def reconcile_bundle_index(spark: SparkSession, root: str) -> DataFrame:
    """Every bundle of the index or the chain, and on which side it stands."""
    return bundle_reports.reconcile_bundle_index(_raw(spark, root), read_table(spark, root, "bundles"))


def epoch_production_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per domain epoch, expected against observed bundles, with checked and flagged operators."""
    return bundle_reports.epoch_production_summary(*_stake_inputs(spark, root))


def landing_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and UTC day, landed blocks and how many are conflicted, reorg edges or untimed."""
    return blocks.landing_quality_daily(_raw(spark, root))


def operator_offline_history(spark: SparkSession, root: str) -> DataFrame:
    """Per operator and domain, epochs flagged by the chain against the recomputed detection."""
    return stake.operator_offline_history(offline_event_agreement(spark, root))


def domain_link_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, domain block time minus linked consensus block time, as a distribution."""
    return cross_chain.daily_cross_chain_latency(_bt(spark, root))
