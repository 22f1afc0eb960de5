WITH rb AS (SELECT * FROM raw_blocks QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY block_number) = 1),
ts AS (
  SELECT *, list_filter(extrinsics, lambda x: x.section = 'timestamp' AND x.method = 'set')[1].args[1] AS ts_arg
  FROM rb
),
res AS (
  SELECT *, CASE WHEN regexp_full_match(ts_arg, '[0-9]+') THEN TRY_CAST(ts_arg AS BIGINT) END AS ext_ts
  FROM ts
), h AS (SELECT chain, block_number, count(DISTINCT hash) AS n, min(hash) AS one FROM rb GROUP BY ALL)
SELECT b.chain, b.block_number, b.hash, b.parent_hash, h.one AS prev_hash
FROM rb b JOIN h ON h.chain = b.chain AND h.block_number = b.block_number - 1
WHERE h.n = 1 AND b.parent_hash <> h.one
