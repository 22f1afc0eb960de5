WITH rb AS (SELECT * FROM raw_blocks QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY block_number) = 1),
ts AS (
  SELECT *, list_filter(extrinsics, lambda x: x.section = 'timestamp' AND x.method = 'set')[1].args[1] AS ts_arg
  FROM rb
),
res AS (
  SELECT *, CASE WHEN regexp_full_match(ts_arg, '[0-9]+') THEN TRY_CAST(ts_arg AS BIGINT) END AS ext_ts
  FROM ts
), h AS (SELECT chain, block_number, count(DISTINCT hash) AS n FROM rb GROUP BY ALL)
SELECT b.chain, b.block_number, b.hash, b.parent_hash, h.n::BIGINT AS siblings,
       EXISTS (SELECT 1 FROM rb k WHERE k.chain = b.chain AND k.block_number = b.block_number + 1
                                    AND k.parent_hash = b.hash) AS has_child
FROM rb b JOIN h USING (chain, block_number) WHERE h.n > 1
