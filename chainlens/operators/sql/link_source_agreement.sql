WITH rb AS (SELECT * FROM raw_blocks WHERE chain = 'evm'
            QUALIFY row_number() OVER (PARTITION BY hash ORDER BY block_number) = 1),
dg AS (
  SELECT lower(hash) AS k,
         max(lower(list_filter(digest_logs, lambda g: g.kind = 'PreRuntime' AND lower(g.engine_id) = '0x52475452')[1].data)) AS digest
  FROM rb GROUP BY 1
),
m AS (SELECT DISTINCT lower(domain_hash) AS k, lower(consensus_block_hash) AS link, source FROM domain_links)
SELECT m.source, count(*)::BIGINT AS mapping_rows,
       count(*) FILTER (WHERE dg.k IS NOT NULL)::BIGINT AS blocks_found,
       count(*) FILTER (WHERE dg.digest IS NOT NULL)::BIGINT AS with_digest,
       count(*) FILTER (WHERE dg.digest = m.link)::BIGINT AS agree,
       count(*) FILTER (WHERE dg.digest IS NOT NULL AND dg.digest <> m.link)::BIGINT AS disagree
FROM m LEFT JOIN dg ON dg.k = m.k
GROUP BY m.source
