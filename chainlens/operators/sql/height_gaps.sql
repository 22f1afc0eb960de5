WITH hs AS (SELECT DISTINCT chain, block_number FROM raw_blocks),
nx AS (SELECT chain, block_number, lead(block_number) OVER (PARTITION BY chain ORDER BY block_number) AS nxt FROM hs)
SELECT chain, block_number + 1 AS gap_start, nxt - 1 AS gap_end, (nxt - block_number - 1)::BIGINT AS missing_count
FROM nx WHERE nxt > block_number + 1
