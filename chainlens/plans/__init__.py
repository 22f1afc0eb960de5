"""Multi-step jobs: confirmed ranges, incremental backfills, compaction, SQL table functions."""
