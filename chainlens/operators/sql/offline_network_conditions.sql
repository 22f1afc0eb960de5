WITH c AS (
  SELECT date_trunc('hour', timestamp_utc) AS hour, delta_since_parent_ms AS delta, coalesce(bundle_count, 0) AS bundles
  FROM (SELECT * FROM block_times WHERE chain = 'consensus'
        QUALIFY row_number() OVER (PARTITION BY hash ORDER BY ingestion_ts_ms) = 1)
),
o AS (
  SELECT date_trunc('hour', timestamp_utc) AS hour, count(*) AS events
  FROM (SELECT * FROM offline_operators
        QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1)
  GROUP BY ALL
),
h AS (
  SELECT hour, avg(delta) AS mean_delta_ms, max(delta)::DOUBLE AS max_delta_ms, avg(bundles) AS bundles_per_block,
         coalesce(any_value(events), 0) AS events
  FROM c LEFT JOIN o USING (hour) GROUP BY hour
),
u AS (UNPIVOT h ON mean_delta_ms, max_delta_ms, bundles_per_block INTO NAME condition VALUE x)
SELECT condition, count(*) AS hours, avg(x) FILTER (events > 0) AS mean_with_events, avg(x) FILTER (events = 0) AS mean_without_events,
       CASE WHEN min(x) < max(x) AND min(events) < max(events) THEN corr(x, events) END AS correlation
FROM u GROUP BY condition
