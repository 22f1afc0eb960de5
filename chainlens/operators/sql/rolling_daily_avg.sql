WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
), daily AS (SELECT to_timestamp((epoch_us(timestamp_utc) - epoch_us(timestamp_utc) % 86400000000) / 1000000.0) AS day, count(*)::BIGINT AS daily_count FROM off GROUP BY 1)
SELECT day, daily_count,
       avg(daily_count::DOUBLE) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg
FROM daily
