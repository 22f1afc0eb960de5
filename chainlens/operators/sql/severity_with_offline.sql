WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
), g AS (
  SELECT CASE WHEN submitted_bundles = 0 THEN '0 bundles (offline)' WHEN shortfall_pct < 10 THEN '< 10% shortfall'
              WHEN shortfall_pct < 25 THEN '10-25% shortfall' WHEN shortfall_pct < 50 THEN '25-50% shortfall'
              ELSE '50%+ shortfall' END AS severity,
         count(*)::BIGINT AS events
  FROM off GROUP BY 1
)
SELECT severity, events, (sign(events * 100) * ((2 * abs(events * 100) * 10 + ((SELECT sum(events) FROM g))) // (2 * ((SELECT sum(events) FROM g)))))::DOUBLE / 10 AS pct FROM g
