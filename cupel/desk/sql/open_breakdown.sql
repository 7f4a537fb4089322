-- Open tickets per priority and category, and per priority and group.
-- uses: judged_tickets
SELECT 'category' AS breakdown, priority_label, category, NULL AS group_id, count(*) AS open_tickets
FROM judged_tickets WHERE is_open GROUP BY priority_label, category
UNION ALL
SELECT 'group', priority_label, NULL, group_id, count(*)
FROM judged_tickets WHERE is_open GROUP BY priority_label, group_id
