WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
)
SELECT shortfall AS bundles_below_threshold, count(*)::BIGINT AS occurrences
FROM off GROUP BY 1 ORDER BY 1
