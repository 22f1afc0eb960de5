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
)
SELECT (SELECT min(block_number) FROM lc WHERE connected) AS min_consensus_height,
       (SELECT max(block_number) FROM lc WHERE connected) AS max_consensus_height,
       (SELECT min(timestamp_utc) FROM lc WHERE connected) AS first_time,
       (SELECT max(timestamp_utc) FROM lc WHERE connected) AS last_time,
       (SELECT min(block_number) FROM d) AS min_domain_height,
       (SELECT max(block_number) FROM d) AS max_domain_height
