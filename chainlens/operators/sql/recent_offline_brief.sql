WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
)
SELECT timestamp_utc, block_number, domain_id, operator_id, submitted_bundles, expected_bundles,
       min_required_bundles, shortfall, shortfall_pct
FROM off ORDER BY block_number DESC, domain_id, operator_id LIMIT 20
