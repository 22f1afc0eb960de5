WITH rb AS (SELECT * FROM raw_blocks QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY block_number) = 1),
res AS (
  SELECT chain, block_number, hash, parent_hash,
         coalesce(CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS BIGINT) END, state_timestamp_ms) AS ts
  FROM (SELECT *, list_filter(extrinsics, lambda x: x.section = 'timestamp' AND x.method = 'set')[1].args[1] AS a FROM rb)
),
h AS (SELECT chain, block_number, count(DISTINCT hash) AS n, min(hash) AS one FROM res GROUP BY ALL),
b AS (
  SELECT r.chain, r.hash, r.ts, here.n AS n, below.n AS below_n, below.one AS prev, r.parent_hash
  FROM res r
  JOIN h here ON here.chain = r.chain AND here.block_number = r.block_number
  LEFT JOIN h below ON below.chain = r.chain AND below.block_number = r.block_number - 1
)
SELECT chain, (DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER)) AS day,
       count(DISTINCT hash)::BIGINT AS blocks,
       count(DISTINCT hash) FILTER (WHERE n > 1)::BIGINT AS conflicted,
       count(DISTINCT hash) FILTER (WHERE below_n = 1 AND parent_hash <> prev)::BIGINT AS reorg_edges,
       count(DISTINCT hash) FILTER (WHERE ts IS NULL)::BIGINT AS no_timestamp
FROM b GROUP BY ALL
