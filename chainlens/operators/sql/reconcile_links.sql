WITH rb AS (SELECT * FROM raw_blocks QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY block_number) = 1),
ts AS (
  SELECT *, list_filter(extrinsics, lambda x: x.section = 'timestamp' AND x.method = 'set')[1].args[1] AS ts_arg
  FROM rb
),
res AS (
  SELECT *, CASE WHEN regexp_full_match(ts_arg, '[0-9]+') THEN TRY_CAST(ts_arg AS BIGINT) END AS ext_ts
  FROM ts
),
blk AS (SELECT block_number, hash, lower(list_filter(digest_logs, lambda g: g.kind = 'PreRuntime' AND lower(g.engine_id) = '0x52475452')[1].data) AS digest_link FROM rb WHERE chain = 'evm'),
m AS (
  SELECT lower(domain_hash) AS k, count(DISTINCT lower(consensus_block_hash)) AS n,
         min(lower(consensus_block_hash)) AS v
  FROM domain_links GROUP BY 1
)
SELECT block_number, hash, digest_link,
       coalesce(digest_link, CASE WHEN m.n = 1 THEN m.v END) AS resolved_link,
       CASE WHEN digest_link IS NOT NULL THEN 'digest' WHEN m.n = 1 THEN 'mapping' ELSE 'unresolved' END AS link_source
FROM blk LEFT JOIN m ON lower(blk.hash) = m.k
