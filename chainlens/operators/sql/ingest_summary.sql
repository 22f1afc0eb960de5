WITH rb AS (SELECT * FROM raw_blocks QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY block_number) = 1),
ts AS (
  SELECT *, list_filter(extrinsics, lambda x: x.section = 'timestamp' AND x.method = 'set')[1].args[1] AS ts_arg
  FROM rb
),
res AS (
  SELECT *, CASE WHEN regexp_full_match(ts_arg, '[0-9]+') THEN TRY_CAST(ts_arg AS BIGINT) END AS ext_ts
  FROM ts
), c AS (
  SELECT len(list_filter(events, lambda e: e.section = 'domains' AND e.method = 'DomainEpochCompleted')) AS ne,
         len(list_filter(events, lambda e: e.section = 'domains' AND e.method = 'OperatorOffline')) AS no
  FROM rb WHERE chain = 'consensus'
)
SELECT count(*) FILTER (WHERE ne > 0)::BIGINT AS epoch_blocks, coalesce(sum(ne), 0)::BIGINT AS epoch_events,
       coalesce(sum(no) FILTER (WHERE ne > 0), 0)::BIGINT AS offline_events,
       coalesce(sum(no) FILTER (WHERE ne = 0), 0)::BIGINT AS dropped_offline_events
FROM c
