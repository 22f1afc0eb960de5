WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
)
SELECT CASE WHEN submitted_bundles = 0 THEN '0 bundles (completely offline)'
            WHEN submitted_bundles < 0.25 * expected_bundles THEN '< 25% of expected'
            WHEN submitted_bundles < 0.50 * expected_bundles THEN '25-50% of expected'
            WHEN submitted_bundles < 0.75 * expected_bundles THEN '50-75% of expected'
            ELSE '75%+ of expected (marginal miss)' END AS production_bucket,
       count(*)::BIGINT AS event_count, avg(shortfall::DOUBLE) AS avg_shortfall
FROM off GROUP BY 1
