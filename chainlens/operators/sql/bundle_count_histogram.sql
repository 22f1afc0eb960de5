WITH bt AS (
  SELECT * FROM block_times
  QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY ingestion_ts_ms) = 1
)
SELECT bundle_count, count(*)::BIGINT AS blocks,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS pct_of_blocks
FROM bt WHERE chain = 'consensus' GROUP BY bundle_count
