WITH rb AS (SELECT * FROM raw_blocks WHERE chain = 'consensus'
            QUALIFY row_number() OVER (PARTITION BY hash ORDER BY block_number) = 1),
res AS (
  SELECT block_number, hash, events,
         coalesce(CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS BIGINT) END, state_timestamp_ms) AS ts
  FROM (SELECT *, list_filter(extrinsics, lambda x: x.section = 'timestamp' AND x.method = 'set')[1].args[1] AS a FROM rb)
),
h AS (SELECT block_number, count(DISTINCT hash) AS n FROM res GROUP BY ALL),
rng AS (SELECT coalesce((SELECT max(block_number) FROM offline_operators) + 1, 1) AS lo,
               (SELECT max(block_number) FROM raw_blocks WHERE chain = 'consensus') - 64 AS hi),
ev AS (
  SELECT r.block_number, r.hash, r.ts, e.section, e.method, e.data, i AS pos
  FROM (SELECT *, unnest(events) AS e, generate_subscripts(events, 1) AS i FROM res) r
  JOIN h USING (block_number), rng
  WHERE h.n = 1 AND r.block_number BETWEEN rng.lo AND rng.hi
),
ep AS (SELECT block_number, TRY_CAST(json_extract(data, '$[0]') AS BIGINT) AS domain_id,
              TRY_CAST(json_extract(data, '$[1]') AS BIGINT) AS epoch_index, pos
       FROM ev WHERE section = 'domains' AND method = 'DomainEpochCompleted'),
off AS (SELECT block_number, hash, ts,
               TRY_CAST(json_extract(data, '$[0]') AS BIGINT) AS operator_id,
               TRY_CAST(json_extract(data, '$[1]') AS BIGINT) AS domain_id,
               TRY_CAST(json_extract(data, '$[2]') AS BIGINT) AS submitted,
               TRY_CAST(json_extract(data, '$[3].expectedBundles') AS BIGINT) AS expected,
               TRY_CAST(json_extract(data, '$[3].minRequiredBundles') AS BIGINT) AS required
        FROM ev WHERE section = 'domains' AND method = 'OperatorOffline'
          AND block_number IN (SELECT block_number FROM ep))
SELECT o.block_number, o.hash AS block_hash, o.ts AS timestamp_ms, to_timestamp((o.ts * 1000) / 1000000.0) AS timestamp_utc,
       o.domain_id,
       coalesce((SELECT arg_min(ep.epoch_index, ep.pos) FROM ep WHERE ep.block_number = o.block_number
                 AND ep.domain_id = o.domain_id), 0) AS epoch_index,
       o.operator_id, o.submitted AS submitted_bundles, o.expected AS expected_bundles,
       o.required AS min_required_bundles, o.required - o.submitted AS shortfall,
       CASE WHEN o.expected > 0
            THEN (sign(o.required - o.submitted) * ((2 * abs(o.required - o.submitted) * 10000 + o.expected) // (2 * o.expected)))::DOUBLE / 100
            ELSE 0.0 END AS shortfall_pct,
       NULL::BIGINT AS ingestion_ts_ms,
       (DATE '1970-01-01' + CAST(floor(o.ts / 86400000) AS INTEGER)) AS date
FROM off o
