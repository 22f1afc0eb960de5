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
cday AS (
  SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(timestamp_utc) / 86400000000) AS INTEGER)) AS day,
         count(*)::BIGINT AS consensus_rows, count(*) FILTER (WHERE connected)::BIGINT AS connected_rows,
         avg(delta_since_parent_ms::DOUBLE) AS avg_consensus_ms
  FROM lc GROUP BY 1
),
dday AS (
  SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(timestamp_utc) / 86400000000) AS INTEGER)) AS day,
         avg(delta_since_parent_ms::DOUBLE) FILTER (WHERE consensus_block_hash IS NOT NULL) AS avg_domain_ms
  FROM d GROUP BY 1
),
j AS (SELECT coalesce(cday.day, dday.day) AS day, coalesce(consensus_rows, 0)::BIGINT AS consensus_rows,
             coalesce(connected_rows, 0)::BIGINT AS connected_rows, avg_consensus_ms, avg_domain_ms
      FROM cday FULL OUTER JOIN dday ON cday.day = dday.day)
SELECT day, consensus_rows, connected_rows, avg_consensus_ms,
       CASE WHEN consensus_rows > 0 THEN connected_rows::DOUBLE / consensus_rows END AS p,
       CASE WHEN connected_rows > 0 THEN avg_consensus_ms / (connected_rows::DOUBLE / consensus_rows) END AS implied_domain_ms,
       avg_domain_ms
FROM j
