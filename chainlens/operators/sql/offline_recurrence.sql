WITH o AS (SELECT DISTINCT domain_id, date_trunc('month', timestamp_utc AT TIME ZONE 'UTC')::DATE AS month, operator_id FROM offline_operators),
m AS (SELECT domain_id, month, list(operator_id) AS ops FROM o GROUP BY ALL)
SELECT a.domain_id, a.month AS month_a, b.month AS month_b, len(a.ops)::BIGINT AS operators_a, len(b.ops)::BIGINT AS operators_b,
       len(list_intersect(a.ops, b.ops))::BIGINT AS operators_both, len(list_intersect(a.ops, b.ops)) / len(a.ops) AS recurrence
FROM m a JOIN m b ON a.domain_id = b.domain_id AND a.month < b.month
