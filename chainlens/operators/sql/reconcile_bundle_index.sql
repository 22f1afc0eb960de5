WITH heights AS (
  SELECT block_number FROM raw_blocks WHERE chain = 'consensus' GROUP BY ALL HAVING count(DISTINCT lower(hash)) = 1
),
e AS (SELECT block_number, unnest(events) AS e FROM raw_blocks WHERE chain = 'consensus'),
chain_side AS (
  SELECT DISTINCT lower(e.data ->> '$[1]') AS bundle_hash, block_number, (e.data ->> '$[0]')::BIGINT AS domain_id,
         (e.data ->> '$[2]')::BIGINT AS operator_id
  FROM e SEMI JOIN heights USING (block_number) WHERE e.section = 'domains' AND e.method = 'BundleStored'
),
index_side AS (
  SELECT DISTINCT lower(bundle_hash) AS bundle_hash, block_number, domain_id, operator_id
  FROM bundles SEMI JOIN heights USING (block_number)
),
every AS (FROM chain_side UNION FROM index_side)
SELECT x.*, EXISTS (FROM chain_side c WHERE (c.bundle_hash, c.block_number, c.domain_id, c.operator_id) = (x.bundle_hash, x.block_number, x.domain_id, x.operator_id)) AS on_chain,
       EXISTS (FROM index_side i WHERE (i.bundle_hash, i.block_number, i.domain_id, i.operator_id) = (x.bundle_hash, x.block_number, x.domain_id, x.operator_id)) AS in_index,
       bundle_hash IN (SELECT bundle_hash FROM chain_side) AND bundle_hash IN (SELECT bundle_hash FROM index_side) AS hash_on_both
FROM every x
