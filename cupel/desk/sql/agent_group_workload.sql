-- Tickets per agent and per group.
-- uses: judged_tickets
SELECT
    holder_type,
    holder_id,
    count(*) AS assigned_tickets,
    count(*) FILTER (is_open) AS open_tickets,
    count(*) FILTER (is_overdue) AS overdue_tickets
FROM (
    SELECT 'agent' AS holder_type, responder_id AS holder_id, * FROM judged_tickets
    UNION ALL
    SELECT 'group', group_id, * FROM judged_tickets
)
GROUP BY ALL
