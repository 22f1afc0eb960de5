WITH bt AS (
  SELECT * FROM block_times
  QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY ingestion_ts_ms) = 1
)
SELECT chain, block_number, hash, timestamp_utc, delta_since_parent_ms,
       delta_since_parent_ms / 6000.0::DOUBLE AS ratio
FROM bt WHERE delta_since_parent_ms > 18000
