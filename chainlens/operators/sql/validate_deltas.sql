WITH bt AS (
  SELECT * FROM block_times
  QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY ingestion_ts_ms) = 1
)
SELECT chain, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE delta_since_parent_ms <= 0)::BIGINT AS nonpositive_deltas,
       avg(delta_since_parent_ms::DOUBLE) AS mean_ms,
       6000::BIGINT AS target_ms,
       avg(delta_since_parent_ms::DOUBLE) / 6000.0 AS mean_over_target
FROM bt GROUP BY chain
