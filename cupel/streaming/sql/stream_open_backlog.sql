-- Open tickets per group and priority.
-- uses: judged_tickets
SELECT
    group_id,
    priority_label,
    count(*) AS open_tickets,
    count(*) FILTER (is_escalated) AS escalated_tickets
FROM judged_tickets
WHERE is_open
GROUP BY ALL
