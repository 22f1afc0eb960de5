WITH bt AS (
  SELECT * FROM block_times
  QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY ingestion_ts_ms) = 1
), daily AS (
  SELECT chain, (DATE '1970-01-01' + CAST(floor(epoch_us(timestamp_utc) / 86400000000) AS INTEGER)) AS day,
         count(*)::BIGINT AS rows, avg(delta_since_parent_ms::DOUBLE) AS mean_ms,
         stddev_samp(delta_since_parent_ms::DOUBLE) AS stddev_ms,
         sum(delta_since_parent_ms)::DOUBLE AS total
  FROM bt GROUP BY ALL
)
SELECT chain, day, rows, mean_ms, stddev_ms,
       sum(total) OVER w / sum(rows) OVER w AS rolling_mean_ms
FROM daily
WINDOW w AS (PARTITION BY chain ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
