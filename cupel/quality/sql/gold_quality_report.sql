-- The eighteen tests of the gold ticket tables, over a list of all cells.
-- uses: ticket_summary, daily_metrics, sla_performance
WITH cells AS (
    SELECT 'ticket_summary' AS model, * FROM (SELECT COLUMNS(*)::VARCHAR FROM ticket_summary)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'daily_metrics', * FROM (SELECT COLUMNS(*)::VARCHAR FROM daily_metrics)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sla_performance', * FROM (
        SELECT
            COLUMNS(*)::VARCHAR,
            json_array(period_start, period_type, group_id, category)::VARCHAR AS grain
        FROM sla_performance
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
rules AS (
    SELECT model, unnest(names) AS column_name, rule, accepted
    FROM (VALUES
        ('ticket_summary', 'unique', ['ticket_id'], NULL),
        ('ticket_summary', 'not_null', ['ticket_id', 'status_label', 'priority_label'], NULL),
        ('ticket_summary', 'not_null', ['created_at', 'created_date', '_gold_built_at'], NULL),
        ('ticket_summary', 'accepted_values', ['status_label'], 'Open|Pending|Resolved|Closed'),
        ('ticket_summary', 'accepted_values', ['priority_label'], 'Low|Medium|High|Urgent'),
        ('daily_metrics', 'unique', ['metric_date'], NULL),
        ('daily_metrics', 'not_null', ['metric_date', 'tickets_created', '_gold_built_at'], NULL),
        ('daily_metrics', 'in_range', ['tickets_created'], 'infinity'),
        ('sla_performance', 'unique', ['grain'], NULL),
        ('sla_performance', 'accepted_values', ['period_type'], 'weekly|monthly'),
        ('sla_performance', 'in_range', ['resolution_sla_pct'], '100'),
        ('sla_performance', 'not_null', ['_gold_built_at'], NULL)
    ) AS listed(model, rule, names, accepted)
)
SELECT
    model,
    column_name,
    rule,
    coalesce(sum(CASE
        WHEN rule = 'not_null' AND cell IS NULL THEN n
        WHEN rule = 'unique' AND cell IS NOT NULL AND n > 1 THEN 1
        WHEN rule = 'accepted_values' AND NOT regexp_full_match(cell, accepted) THEN 1
        WHEN rule = 'in_range'
            AND try_cast(cell AS DOUBLE) NOT BETWEEN 0 AND try_cast(accepted AS DOUBLE) THEN n
    END), 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'error') AS status
FROM rules
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (model, column_name)
GROUP BY model, column_name, rule
