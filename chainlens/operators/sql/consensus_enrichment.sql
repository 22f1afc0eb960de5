WITH rb AS (SELECT * FROM raw_blocks QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY block_number) = 1),
ts AS (
  SELECT *, list_filter(extrinsics, lambda x: x.section = 'timestamp' AND x.method = 'set')[1].args[1] AS ts_arg
  FROM rb
),
res AS (
  SELECT *, CASE WHEN regexp_full_match(ts_arg, '[0-9]+') THEN TRY_CAST(ts_arg AS BIGINT) END AS ext_ts
  FROM ts
)
SELECT block_number, hash,
       coalesce(len(list_filter(events, lambda e: e.section = 'archive' AND e.method = 'SegmentHeaderStored')) > 0, false)
         AS contained_store_segment_headers,
       coalesce(len(list_filter(events, lambda e: e.section = 'domains' AND e.method = 'BundleStored')), 0)::BIGINT
         AS bundle_count
FROM rb WHERE chain = 'consensus'
