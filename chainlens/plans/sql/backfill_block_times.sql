WITH rb AS (SELECT * FROM raw_blocks QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY block_number) = 1),
res AS (
  SELECT chain, block_number, hash, parent_hash,
         coalesce(CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS BIGINT) END, state_timestamp_ms) AS ts,
         CASE WHEN chain = 'consensus' THEN coalesce(len(list_filter(events, lambda e: e.section = 'archive' AND e.method = 'SegmentHeaderStored')) > 0, false) END AS seg,
         CASE WHEN chain = 'consensus' THEN coalesce(len(list_filter(events, lambda e: e.section = 'domains' AND e.method = 'BundleStored')), 0)::BIGINT END AS bc,
         CASE WHEN chain = 'evm' THEN lower(list_filter(digest_logs, lambda g: g.kind = 'PreRuntime' AND lower(g.engine_id) = '0x52475452')[1].data) END AS link
  FROM (SELECT *, list_filter(extrinsics, lambda x: x.section = 'timestamp' AND x.method = 'set')[1].args[1] AS a FROM rb)
),
h AS (SELECT chain, block_number, count(DISTINCT hash) AS n, min(hash) AS one, min(ts) AS one_ts FROM res GROUP BY ALL),
tips AS (SELECT chain, max(block_number) - 64 AS e FROM raw_blocks GROUP BY chain),
st AS (SELECT chain, max(block_number) AS m FROM block_times GROUP BY chain),
rng AS (SELECT tips.chain, coalesce(st.m + 1, greatest(1, tips.e - 5000)) AS s, tips.e FROM tips LEFT JOIN st USING (chain))
SELECT b.chain, b.block_number, b.hash, b.parent_hash, b.ts AS timestamp_ms,
       to_timestamp((b.ts * 1000) / 1000000.0) AS timestamp_utc, b.ts - p.one_ts AS delta_since_parent_ms,
       NULL::BIGINT AS ingestion_ts_ms, b.seg AS contained_store_segment_headers, b.bc AS bundle_count,
       b.link AS consensus_block_hash, (DATE '1970-01-01' + CAST(floor(b.ts / 86400000) AS INTEGER)) AS date
FROM res b
JOIN rng ON rng.chain = b.chain
JOIN h hb ON hb.chain = b.chain AND hb.block_number = b.block_number AND hb.n = 1
JOIN h p ON p.chain = b.chain AND p.block_number = b.block_number - 1 AND p.n = 1 AND p.one = b.parent_hash
WHERE b.block_number BETWEEN rng.s AND rng.e
