WITH ep AS (
  SELECT domain_id, epoch_index, min(completed_at) AS completed_at, min(first_block) AS first_block, min(last_block) AS last_block,
         min(slots) AS slots, min(slot_probability_num)::DOUBLE / min(slot_probability_den) AS b
  FROM domain_epochs GROUP BY ALL
),
st AS (
  SELECT domain_id, epoch_index, operator_id, min(TRY_CAST(trim(stake) AS DOUBLE)) AS stake
  FROM operator_stakes GROUP BY ALL
),
bd AS (SELECT * FROM bundles QUALIFY row_number() OVER (PARTITION BY bundle_hash ORDER BY block_number, domain_id, epoch_index NULLS FIRST, operator_id) = 1),
sub AS (
  SELECT bd.domain_id, coalesce(bd.epoch_index, ep.epoch_index) AS epoch_index, bd.operator_id, count(*) AS n
  FROM bd LEFT JOIN ep ON bd.epoch_index IS NULL AND ep.domain_id = bd.domain_id
                       AND bd.block_number BETWEEN ep.first_block AND ep.last_block
  GROUP BY ALL
),
mu AS (
  SELECT domain_id, epoch_index, operator_id, completed_at,
         slots * b * (stake / sum(stake) OVER (PARTITION BY domain_id, epoch_index)) AS mu
  FROM st JOIN ep USING (domain_id, epoch_index)
),
f AS (
  SELECT domain_id, hour(completed_at AT TIME ZONE 'UTC') AS h, coalesce(n, 0) < floor(mu - sqrt(2 * mu * ln(100))) AS flagged
  FROM mu LEFT JOIN sub USING (domain_id, epoch_index, operator_id) WHERE mu >= 10
),
hours AS (
  SELECT domain_id, h, count(*) AS n, count(*) FILTER (WHERE flagged) AS k, cos(2 * pi() * h / 24) AS x, sin(2 * pi() * h / 24) AS y
  FROM f GROUP BY domain_id, h
),
m AS (
  SELECT domain_id, sum(n) AS checked, sum(k) AS flagged, count(*) AS hours, arg_max(h, k / n - h / 1e9) AS peak,
         sum(n * x) / sum(n) AS mx, sum(n * y) / sum(n) AS my, sum(k * x) AS kx, sum(k * y) AS ky
  FROM hours GROUP BY domain_id
),
v AS (
  SELECT domain_id, sum(n * (x - mx) * (x - mx)) / sum(n) AS vxx, sum(n * (y - my) * (y - my)) / sum(n) AS vyy,
         sum(n * (x - mx) * (y - my)) / sum(n) AS vxy
  FROM hours JOIN m USING (domain_id) GROUP BY domain_id
),
t AS (SELECT *, kx - flagged * mx AS dx, ky - flagged * my AS dy FROM m JOIN v USING (domain_id))
SELECT domain_id, checked::BIGINT AS checked, flagged::BIGINT AS flagged, CASE WHEN flagged > 0 THEN peak END::BIGINT AS peak_hour,
       CASE WHEN flagged > 0 AND hours >= 3
            THEN exp(-(vyy * dx * dx - 2 * vxy * dx * dy + vxx * dy * dy) / (flagged * (vxx * vyy - vxy * vxy)) / 2) END AS p_value
FROM t
