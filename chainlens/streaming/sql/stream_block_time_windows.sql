WITH bt AS (
  SELECT * FROM block_times
  QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY ingestion_ts_ms) = 1
)
SELECT chain,
       to_timestamp((epoch_us(timestamp_utc) - epoch_us(timestamp_utc) % 3600000000) / 1000000.0) AS window_start,
       count(*)::BIGINT AS rows, avg(delta_since_parent_ms::DOUBLE) AS mean_ms,
       max(delta_since_parent_ms)::BIGINT AS max_ms
FROM bt GROUP BY ALL
