WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
), g AS (
  SELECT operator_id, count(*)::BIGINT AS n, sum(round(shortfall_pct * 100)::BIGINT) AS pct_h,
         sum(submitted_bundles) AS sub, sum(expected_bundles) AS exp,
         min(timestamp_utc) AS first_flagged, max(timestamp_utc) AS last_flagged
  FROM off GROUP BY operator_id
)
SELECT operator_id, n AS times_flagged,
       (sign(pct_h) * ((2 * abs(pct_h) * 10 + (n * 100)) // (2 * (n * 100))))::DOUBLE / 10 AS avg_shortfall_pct,
       (sign(sub) * ((2 * abs(sub) * 1 + (n)) // (2 * (n))))::DOUBLE / 1 AS avg_submitted,
       (sign(exp) * ((2 * abs(exp) * 1 + (n)) // (2 * (n))))::DOUBLE / 1 AS avg_expected,
       first_flagged, last_flagged
FROM g ORDER BY times_flagged DESC, operator_id
