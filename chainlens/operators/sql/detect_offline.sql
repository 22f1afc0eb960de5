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
f AS (SELECT *, checked AND submitted_bundles < min_required_bundles AS flagged FROM v)
SELECT domain_id, epoch_index, operator_id, submitted_bundles, expected_bundles, min_required_bundles,
       min_required_bundles - submitted_bundles AS shortfall, mu
FROM f WHERE flagged
