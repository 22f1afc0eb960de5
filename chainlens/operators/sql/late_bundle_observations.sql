WITH rb AS (SELECT * FROM raw_blocks WHERE chain = 'consensus'
            QUALIFY row_number() OVER (PARTITION BY hash ORDER BY block_number) = 1),
ts AS (
  SELECT block_number, hash,
         list_filter(extrinsics, lambda x: x.section = 'timestamp' AND x.method = 'set')[1].args[1] AS a,
         state_timestamp_ms
  FROM rb
),
bt AS (
  SELECT block_number, count(DISTINCT hash) AS n,
         min(coalesce(CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS BIGINT) END, state_timestamp_ms)) AS t
  FROM ts GROUP BY block_number
),
bd AS (SELECT * FROM bundles
       QUALIFY row_number() OVER (PARTITION BY bundle_hash ORDER BY block_number, domain_id, observed_at) = 1),
j AS (
  SELECT bd.domain_id, (DATE '1970-01-01' + CAST(floor(bt.t / 86400000) AS INTEGER)) AS day,
         CAST(epoch_us(bd.observed_at) / 1000 - bt.t AS BIGINT) AS lag_ms
  FROM bd JOIN bt ON bd.block_number = bt.block_number AND bt.n = 1
)
SELECT domain_id, day, count(*)::BIGINT AS bundles, min(lag_ms) AS min_lag_ms,
       quantile_cont(lag_ms::DOUBLE, 0.5) AS p50_lag_ms, quantile_cont(lag_ms::DOUBLE, 0.9) AS p90_lag_ms,
       max(lag_ms) AS max_lag_ms, count(*) FILTER (WHERE lag_ms > 3600000)::BIGINT AS late_bundles
FROM j GROUP BY ALL
