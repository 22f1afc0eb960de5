SELECT block_number, block_hash, timestamp_ms, timestamp_utc, domain_id, epoch_index, operator_id,
       submitted_bundles, expected_bundles, min_required_bundles, shortfall, shortfall_pct, ingestion_ts_ms, date
FROM offline_operators
QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
