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
), cov AS (
  SELECT domain_id, epoch_index, count(*)::BIGINT AS operators, any_value(b) AS b,
         1 - product(1 - least(1.0, b * share)) AS p_slot
  FROM sh GROUP BY ALL
),
bd AS (SELECT * FROM bundles QUALIFY row_number() OVER (PARTITION BY bundle_hash ORDER BY block_number, domain_id) = 1),
hs AS (SELECT DISTINCT domain_id, block_number FROM bd),
car AS (
  SELECT ep.domain_id, ep.epoch_index, count(*) AS carrying
  FROM hs JOIN ep ON hs.domain_id = ep.domain_id AND hs.block_number BETWEEN ep.first_block AND ep.last_block
  GROUP BY ALL
)
SELECT cov.domain_id, cov.epoch_index, p_slot / (1.0 / 6 + (1 - 1.0 / 6) * p_slot) AS model_p_block,
       (ep.last_block - ep.first_block + 1)::BIGINT AS blocks,
       coalesce(car.carrying, 0)::BIGINT AS carrying,
       coalesce(car.carrying, 0)::DOUBLE / (ep.last_block - ep.first_block + 1) AS observed_p_block
FROM cov JOIN ep USING (domain_id, epoch_index) LEFT JOIN car USING (domain_id, epoch_index)
