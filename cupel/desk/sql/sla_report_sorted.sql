-- The SLA report, numbered in reading order.
-- uses: sla_performance
SELECT * EXCLUDE _gold_built_at, row_number() OVER (
    ORDER BY period_start DESC NULLS FIRST, period_type, group_id NULLS FIRST, category NULLS FIRST
) AS row_no
FROM sla_performance
