WITH jobs(job, chain) AS (VALUES ('block_times', 'consensus'), ('block_times', 'evm'), ('offline_operators', 'consensus')),
tips AS (SELECT chain, max(block_number) AS tip FROM raw_blocks GROUP BY chain),
bt AS (SELECT chain, max(block_number) AS m FROM block_times GROUP BY chain),
off AS (SELECT max(block_number) AS m FROM offline_operators)
SELECT j.job, j.chain, t.tip AS tip_height, t.tip - 64 AS end_height,
       CASE WHEN j.job = 'block_times' THEN bt.m ELSE (SELECT m FROM off) END AS stored_max_height,
       coalesce(CASE WHEN j.job = 'block_times' THEN bt.m ELSE (SELECT m FROM off) END + 1,
                CASE WHEN j.job = 'block_times' THEN greatest(1, t.tip - 64 - 5000) ELSE 1 END) AS start_height
FROM jobs j LEFT JOIN tips t USING (chain) LEFT JOIN bt USING (chain)
