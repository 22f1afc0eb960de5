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
)
SELECT domain_id, epoch_index, operators, p_slot,
       p_slot / (1.0 / 6 + (1 - 1.0 / 6) * p_slot) AS p_block,
       1 - exp(-b) AS equal_stake_p_slot,
       (1 - exp(-b)) / (1.0 / 6 + (1 - 1.0 / 6) * (1 - exp(-b))) AS equal_stake_p_block,
       CASE WHEN p_slot <> 0 THEN 6000 / (p_slot / (1.0 / 6 + (1 - 1.0 / 6) * p_slot)) END AS implied_domain_ms
FROM cov
