WITH bt AS (
  SELECT * FROM block_times
  QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY ingestion_ts_ms) = 1
),
c AS (SELECT * FROM bt WHERE chain = 'consensus'),
d AS (SELECT * FROM bt WHERE chain = 'evm'),
links AS (SELECT DISTINCT consensus_block_hash AS link FROM d WHERE consensus_block_hash IS NOT NULL),
lc AS (SELECT c.*, c.hash IN (SELECT link FROM links) AS connected FROM c),
win AS (
  SELECT lc.* FROM lc, (SELECT min(block_number) lo, max(block_number) hi FROM lc WHERE connected) b
  WHERE lc.block_number BETWEEN b.lo AND b.hi
),
pairs AS (SELECT (d.timestamp_ms - c.timestamp_ms) AS l FROM d JOIN c ON d.consensus_block_hash = c.hash)
SELECT count(*)::BIGINT AS rows, min(l)::BIGINT AS min_ms,
       quantile_cont(l::DOUBLE, 0.5) AS p50_ms, quantile_cont(l::DOUBLE, 0.9) AS p90_ms,
       quantile_cont(l::DOUBLE, 0.99) AS p99_ms, avg(l::DOUBLE) AS mean_ms,
       stddev_samp(l::DOUBLE) AS stddev_ms, max(l)::BIGINT AS max_ms
FROM pairs
