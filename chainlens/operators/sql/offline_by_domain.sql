WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
)
SELECT domain_id, count(*)::BIGINT AS offline_events, count(DISTINCT operator_id)::BIGINT AS unique_operators,
       count(DISTINCT epoch_index) FILTER (WHERE epoch_index <> 0)::BIGINT AS epochs,
       avg(shortfall_pct) AS avg_shortfall_pct,
       count(*) FILTER (WHERE submitted_bundles = 0)::BIGINT AS silent_events
FROM off GROUP BY domain_id
