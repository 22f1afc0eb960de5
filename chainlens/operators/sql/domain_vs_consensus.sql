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
w AS (SELECT avg(delta_since_parent_ms::DOUBLE) AS avg_consensus_ms, count(*) AS n FROM win),
p AS (SELECT w.avg_consensus_ms,
             CASE WHEN w.n > 0 THEN (SELECT count(*) FROM links)::DOUBLE / w.n END AS p FROM w)
SELECT avg_consensus_ms, p,
       CASE WHEN p <> 0 THEN avg_consensus_ms / p END AS implied_domain_ms,
       (SELECT avg(delta_since_parent_ms::DOUBLE) FROM d WHERE consensus_block_hash IS NOT NULL) AS avg_domain_ms
FROM p
