WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
), g AS (
  SELECT count(*)::BIGINT AS n, sum(expected_bundles) AS e, sum(min_required_bundles) AS r,
         sum(expected_bundles - min_required_bundles) AS b,
         avg(CASE WHEN expected_bundles > 0
                  THEN (expected_bundles - min_required_bundles)::DOUBLE / expected_bundles * 100 END) AS bp
  FROM off
)
SELECT CASE WHEN n > 0 THEN (sign(e) * ((2 * abs(e) * 10 + (n)) // (2 * (n))))::DOUBLE / 10 END AS avg_expected,
       CASE WHEN n > 0 THEN (sign(r) * ((2 * abs(r) * 10 + (n)) // (2 * (n))))::DOUBLE / 10 END AS avg_threshold,
       CASE WHEN n > 0 THEN (sign(b) * ((2 * abs(b) * 10 + (n)) // (2 * (n))))::DOUBLE / 10 END AS avg_buffer,
       round(bp, 1) AS avg_buffer_pct
FROM g
