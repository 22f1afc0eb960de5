WITH ep AS (
  SELECT domain_id, epoch_index, first_block, last_block, slots,
         slot_probability_num::DOUBLE / slot_probability_den AS b
  FROM domain_epochs QUALIFY row_number() OVER (PARTITION BY domain_id, epoch_index ORDER BY slots) = 1
),
st AS (
  SELECT domain_id, epoch_index, operator_id, min(TRY_CAST(trim(stake) AS DOUBLE)) AS stake
  FROM operator_stakes GROUP BY ALL
),
sh AS (
  SELECT st.domain_id, st.epoch_index, st.operator_id, ep.slots, ep.b,
         st.stake / sum(st.stake) OVER (PARTITION BY st.domain_id, st.epoch_index) AS share
  FROM st JOIN ep USING (domain_id, epoch_index)
),
bd AS (SELECT * FROM bundles QUALIFY row_number() OVER (PARTITION BY bundle_hash ORDER BY block_number, domain_id, epoch_index NULLS FIRST, operator_id) = 1),
be AS (
  SELECT bd.bundle_hash, bd.domain_id, coalesce(bd.epoch_index, ep.epoch_index) AS epoch_index, bd.operator_id
  FROM bd LEFT JOIN ep ON bd.epoch_index IS NULL AND ep.domain_id = bd.domain_id
                       AND bd.block_number BETWEEN ep.first_block AND ep.last_block
),
sub AS (SELECT domain_id, epoch_index, operator_id, count(*) AS n FROM be GROUP BY ALL),
chk AS (
  SELECT sh.domain_id, sh.epoch_index, sh.operator_id, sh.share, sh.slots * sh.b * sh.share AS mu,
         coalesce(sub.n, 0)::BIGINT AS submitted_bundles
  FROM sh LEFT JOIN sub USING (domain_id, epoch_index, operator_id)
),
v AS (
  SELECT *, floor(mu)::BIGINT AS expected_bundles,
         floor(mu - sqrt(2 * mu * ln(100)))::BIGINT AS min_required_bundles,
         coalesce(mu >= 10, false) AS checked
  FROM chk
),
f AS (SELECT *, checked AND submitted_bundles < min_required_bundles AS flagged FROM v),
rbc AS (SELECT * FROM raw_blocks WHERE chain = 'consensus'
         QUALIFY row_number() OVER (PARTITION BY hash ORDER BY block_number) = 1),
hc AS (SELECT block_number, count(DISTINCT hash) AS n FROM rbc GROUP BY ALL),
evc AS (
  SELECT r.block_number, e.section, e.method, e.data, i AS pos
  FROM (SELECT *, unnest(events) AS e, generate_subscripts(events, 1) AS i FROM rbc) r
  JOIN hc USING (block_number)
  WHERE hc.n = 1
),
epc AS (SELECT block_number, TRY_CAST(json_extract(data, '$[0]') AS BIGINT) AS domain_id,
               TRY_CAST(json_extract(data, '$[1]') AS BIGINT) AS epoch_index, pos
        FROM evc WHERE section = 'domains' AND method = 'DomainEpochCompleted'),
offc AS (SELECT block_number,
                TRY_CAST(json_extract(data, '$[0]') AS BIGINT) AS operator_id,
                TRY_CAST(json_extract(data, '$[1]') AS BIGINT) AS domain_id,
                TRY_CAST(json_extract(data, '$[2]') AS BIGINT) AS submitted
         FROM evc WHERE section = 'domains' AND method = 'OperatorOffline'
           AND block_number IN (SELECT block_number FROM epc)),
chain_rows AS (
  SELECT o.domain_id,
         coalesce((SELECT arg_min(epc.epoch_index, epc.pos) FROM epc
                   WHERE epc.block_number = o.block_number AND epc.domain_id = o.domain_id), 0) AS epoch_index,
         o.operator_id, o.submitted, o.block_number
  FROM offc o
),
chain_side AS (SELECT domain_id, epoch_index, operator_id, arg_min(submitted, block_number) AS chain_submitted, TRUE AS present
               FROM chain_rows GROUP BY ALL),
ours AS (SELECT domain_id, epoch_index, operator_id, submitted_bundles AS recomputed_submitted, TRUE AS present FROM f WHERE flagged)
SELECT coalesce(c.domain_id, o.domain_id) AS domain_id, coalesce(c.epoch_index, o.epoch_index) AS epoch_index,
       coalesce(c.operator_id, o.operator_id) AS operator_id,
       c.present IS NOT NULL AS on_chain, o.present IS NOT NULL AS recomputed,
       c.chain_submitted, o.recomputed_submitted
FROM chain_side c FULL OUTER JOIN ours o
  ON c.domain_id = o.domain_id AND c.epoch_index = o.epoch_index AND c.operator_id = o.operator_id
