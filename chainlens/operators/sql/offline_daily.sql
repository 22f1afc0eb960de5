WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
)
SELECT to_timestamp((epoch_us(timestamp_utc) - epoch_us(timestamp_utc) % 86400000000) / 1000000.0) AS day, count(*)::BIGINT AS offline_events,
       count(DISTINCT operator_id)::BIGINT AS unique_operators,
       count(DISTINCT block_number)::BIGINT AS epoch_transitions
FROM off GROUP BY 1
