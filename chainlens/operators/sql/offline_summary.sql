WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
)
SELECT count(*)::BIGINT AS total_events, count(DISTINCT operator_id)::BIGINT AS unique_operators,
       count(DISTINCT domain_id)::BIGINT AS unique_domains, min(timestamp_utc) AS first_event,
       max(timestamp_utc) AS last_event, avg(shortfall_pct) AS avg_shortfall_pct
FROM off
