WITH rb AS (SELECT * FROM raw_blocks QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY block_number) = 1),
ts AS (
  SELECT *, list_filter(extrinsics, lambda x: x.section = 'timestamp' AND x.method = 'set')[1].args[1] AS ts_arg
  FROM rb
),
res AS (
  SELECT *, CASE WHEN regexp_full_match(ts_arg, '[0-9]+') THEN TRY_CAST(ts_arg AS BIGINT) END AS ext_ts
  FROM ts
)
SELECT block_number, hash, lower(list_filter(digest_logs, lambda g: g.kind = 'PreRuntime' AND lower(g.engine_id) = '0x52475452')[1].data) AS consensus_block_hash FROM rb WHERE chain = 'evm'
