WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
)
SELECT operator_id, count(*)::BIGINT AS times_flagged, avg(submitted_bundles::DOUBLE) AS avg_submitted,
       avg(expected_bundles::DOUBLE) AS avg_expected, avg(min_required_bundles::DOUBLE) AS avg_threshold,
       avg(CASE WHEN expected_bundles > 0 THEN submitted_bundles::DOUBLE / expected_bundles * 100 END)
         AS avg_production_rate_pct
FROM off GROUP BY operator_id ORDER BY times_flagged DESC, operator_id
