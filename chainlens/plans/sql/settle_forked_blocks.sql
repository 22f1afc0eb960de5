WITH RECURSIVE rb AS (SELECT * FROM raw_blocks QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY block_number) = 1),
res AS (
  SELECT chain, block_number, hash, parent_hash,
         coalesce(CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS BIGINT) END, state_timestamp_ms) AS ts,
         CASE WHEN chain = 'consensus' THEN coalesce(len(list_filter(events, lambda e: e.section = 'archive' AND e.method = 'SegmentHeaderStored')) > 0, false) END AS seg,
         CASE WHEN chain = 'consensus' THEN coalesce(len(list_filter(events, lambda e: e.section = 'domains' AND e.method = 'BundleStored')), 0)::BIGINT END AS bc,
         CASE WHEN chain = 'evm' THEN lower(list_filter(digest_logs, lambda g: g.kind = 'PreRuntime' AND lower(g.engine_id) = '0x52475452')[1].data) END AS link
  FROM (SELECT *, list_filter(extrinsics, lambda x: x.section = 'timestamp' AND x.method = 'set')[1].args[1] AS a FROM rb)
),
h AS (SELECT chain, block_number, count(DISTINCT hash) AS n, min(hash) AS one, min(ts) AS one_ts FROM res GROUP BY ALL),
forked AS (SELECT chain, block_number FROM h WHERE n > 1),
walk AS (
  SELECT r.chain, r.block_number AS height, r.hash AS sibling, r.hash, 0 AS up FROM res r JOIN forked USING (chain, block_number)
  UNION
  SELECT w.chain, w.height, w.sibling, r.hash, w.up + 1
  FROM walk w JOIN res r ON r.chain = w.chain AND r.block_number = w.height + w.up + 1 AND r.parent_hash = w.hash
  WHERE w.up < 64
),
settled AS (
  SELECT chain, height AS block_number, min(sibling) AS hash FROM walk WHERE up = 64 GROUP BY ALL HAVING count(DISTINCT sibling) = 1
),
left_over AS (
  SELECT r.* FROM res r JOIN h USING (chain, block_number) LEFT JOIN settled s USING (chain, block_number)
  WHERE h.n = 1 OR s.hash = r.hash
)
SELECT b.chain, b.block_number, b.hash, b.parent_hash, b.ts AS timestamp_ms,
       to_timestamp((b.ts * 1000) / 1000000.0) AS timestamp_utc, b.ts - p.ts AS delta_since_parent_ms,
       NULL::BIGINT AS ingestion_ts_ms, b.seg AS contained_store_segment_headers, b.bc AS bundle_count,
       b.link AS consensus_block_hash, (DATE '1970-01-01' + CAST(floor(b.ts / 86400000) AS INTEGER)) AS date
FROM left_over b
JOIN left_over p ON p.chain = b.chain AND p.block_number = b.block_number - 1 AND p.hash = b.parent_hash
WHERE b.ts IS NOT NULL AND p.ts IS NOT NULL
  AND EXISTS (FROM settled s WHERE s.chain = b.chain AND b.block_number - s.block_number IN (0, 1))
  AND NOT EXISTS (FROM block_times t WHERE t.chain = b.chain AND t.block_number = b.block_number)
