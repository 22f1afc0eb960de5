SELECT chain, block_number, hash, parent_hash, timestamp_ms, timestamp_utc, delta_since_parent_ms,
       ingestion_ts_ms, contained_store_segment_headers, bundle_count, consensus_block_hash, date
FROM block_times
QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY ingestion_ts_ms) = 1
