WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
)
SELECT ((epoch_us(timestamp_utc) % 86400000000) // 3600000000)::BIGINT AS hour_of_day,
       count(*)::BIGINT AS offline_events, count(DISTINCT operator_id)::BIGINT AS unique_operators
FROM off GROUP BY 1 ORDER BY 1
