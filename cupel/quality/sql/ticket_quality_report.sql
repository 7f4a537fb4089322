-- The eighteen tests of bronze and silver tickets, over a list of all cells.
-- uses: bronze_tickets, silver_tickets
WITH cells AS (
    SELECT 'bronze_tickets' AS model, 'ticket_id' AS column_name, ticket_id AS cell
    FROM bronze_tickets
    UNION ALL
    SELECT 'silver_tickets', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_tickets)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
rules AS (
    SELECT layer || '_tickets' AS model, unnest(names) AS column_name, rule, accepted
    FROM (VALUES
        ('bronze', 'unique', ['ticket_id'], NULL),
        ('bronze', 'not_null', ['ticket_id'], NULL),
        ('silver', 'unique', ['ticket_id'], NULL),
        ('silver', 'not_null', ['ticket_id', 'subject', 'status_code', 'status_label'], NULL),
        ('silver', 'not_null', ['priority_code', 'priority_label', 'is_escalated'], NULL),
        ('silver', 'not_null', ['is_spam', 'created_at', 'updated_at', '_silver_loaded_at'], NULL),
        ('silver', 'accepted_values', ['status_code'], '2|3|4|5'),
        ('silver', 'accepted_values', ['priority_code'], '1|2|3|4'),
        ('silver', 'accepted_values', ['status_label'], 'Open|Pending|Resolved|Closed|Unknown'),
        ('silver', 'accepted_values', ['priority_label'], 'Low|Medium|High|Urgent|Unknown')
    ) AS listed(layer, rule, names, accepted)
)
SELECT
    model,
    column_name,
    rule,
    coalesce(sum(CASE
        WHEN rule = 'not_null' AND cell IS NULL THEN n
        WHEN rule = 'unique' AND cell IS NOT NULL AND n > 1 THEN 1
        WHEN rule = 'accepted_values' AND NOT regexp_full_match(cell, accepted) THEN 1
    END), 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'error') AS status
FROM rules
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (model, column_name)
GROUP BY model, column_name, rule
