WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
)
SELECT avg(expected_bundles::DOUBLE) AS avg_expected, avg(min_required_bundles::DOUBLE) AS avg_threshold,
       avg((expected_bundles - min_required_bundles)::DOUBLE) AS avg_buffer_size,
       avg(CASE WHEN expected_bundles > 0
                THEN (expected_bundles - min_required_bundles)::DOUBLE / expected_bundles * 100 END) AS avg_buffer_pct
FROM off
