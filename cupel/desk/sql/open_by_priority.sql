-- Open tickets per priority.
-- uses: judged_tickets
SELECT
    priority_label,
    count(*) AS open_tickets,
    row_number() OVER (ORDER BY count(*) DESC, priority_label)::INTEGER AS row_no
FROM judged_tickets
WHERE is_open
GROUP BY priority_label
