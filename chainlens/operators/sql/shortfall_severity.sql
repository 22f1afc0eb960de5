WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
), g AS (
  SELECT CASE WHEN shortfall_pct < 10 THEN '0-10% shortfall' WHEN shortfall_pct < 25 THEN '10-25% shortfall'
              WHEN shortfall_pct < 50 THEN '25-50% shortfall' WHEN shortfall_pct < 75 THEN '50-75% shortfall'
              ELSE '75%+ shortfall' END AS severity_bucket,
         count(*)::BIGINT AS event_count
  FROM off GROUP BY 1
)
SELECT severity_bucket, event_count, (sign(event_count * 100) * ((2 * abs(event_count * 100) * 100 + ((SELECT sum(event_count) FROM g))) // (2 * ((SELECT sum(event_count) FROM g)))))::DOUBLE / 100 AS pct_of_total
FROM g
