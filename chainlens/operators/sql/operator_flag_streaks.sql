WITH off AS (
  SELECT * FROM offline_operators
  QUALIFY row_number() OVER (PARTITION BY block_number, domain_id, operator_id ORDER BY ingestion_ts_ms) = 1
), e AS (SELECT DISTINCT domain_id, operator_id, epoch_index FROM off WHERE epoch_index <> 0),
runs AS (
  SELECT domain_id, operator_id, epoch_index - row_number() OVER (PARTITION BY domain_id, operator_id ORDER BY epoch_index) AS run,
         epoch_index FROM e
),
r AS (SELECT domain_id, operator_id, run, count(*) AS len, min(epoch_index) AS start FROM runs GROUP BY ALL)
SELECT domain_id, operator_id, sum(len)::BIGINT AS flagged_epochs,
       max(len)::BIGINT AS longest_streak,
       arg_min(start, struct_pack(neg_len := -len, s := start)) AS streak_start_epoch
FROM r GROUP BY domain_id, operator_id
