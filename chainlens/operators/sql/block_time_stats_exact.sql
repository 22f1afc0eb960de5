WITH bt AS (
  SELECT * FROM block_times
  QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY ingestion_ts_ms) = 1
)
SELECT count(*)::BIGINT AS rows,
       quantile_cont(d, 0.5) AS p50_ms,
       quantile_cont(d, 0.9) AS p90_ms,
       quantile_cont(d, 0.99) AS p99_ms,
       avg(d) AS mean_ms,
       stddev_samp(d) AS stddev_ms,
       max(delta_since_parent_ms)::BIGINT AS max_ms
FROM (SELECT *, delta_since_parent_ms::DOUBLE AS d FROM bt WHERE chain = 'consensus')

