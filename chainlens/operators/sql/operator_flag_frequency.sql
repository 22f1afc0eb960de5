WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
)
SELECT operator_id, count(*)::BIGINT AS times_flagged, avg(shortfall::DOUBLE) AS avg_shortfall,
       avg(shortfall_pct) AS avg_shortfall_pct, sum(shortfall)::BIGINT AS total_shortfall,
       min(timestamp_utc) AS first_flagged, max(timestamp_utc) AS last_flagged
FROM off GROUP BY operator_id ORDER BY times_flagged DESC, operator_id
