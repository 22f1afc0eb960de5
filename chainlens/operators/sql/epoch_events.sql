WITH rb AS (SELECT * FROM raw_blocks QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY block_number) = 1),
ts AS (
  SELECT *, list_filter(extrinsics, lambda x: x.section = 'timestamp' AND x.method = 'set')[1].args[1] AS ts_arg
  FROM rb
),
res AS (
  SELECT *, CASE WHEN regexp_full_match(ts_arg, '[0-9]+') THEN TRY_CAST(ts_arg AS BIGINT) END AS ext_ts
  FROM ts
), ev AS (
  SELECT block_number, hash, e.section, e.method, e.data, i - 1 AS event_index
  FROM (SELECT block_number, hash, unnest(events) AS e, generate_subscripts(events, 1) AS i
        FROM rb WHERE chain = 'consensus')
)
SELECT block_number, hash AS block_hash, event_index::INTEGER AS event_index,
       TRY_CAST(json_extract(data, '$[0]') AS BIGINT) AS domain_id,
       TRY_CAST(json_extract(data, '$[1]') AS BIGINT) AS epoch_index
FROM ev WHERE section = 'domains' AND method = 'DomainEpochCompleted'
