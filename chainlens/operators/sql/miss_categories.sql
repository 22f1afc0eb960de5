WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
)
SELECT CASE WHEN shortfall <= 2 THEN 'marginal (1-2 bundles)' WHEN shortfall <= 5 THEN 'moderate (3-5 bundles)'
            WHEN shortfall <= 10 THEN 'significant (6-10 bundles)' ELSE 'severe (10+ bundles)' END AS miss_category,
       count(*)::BIGINT AS events, avg(shortfall_pct) AS avg_shortfall_pct
FROM off GROUP BY 1
