-- Tickets per status and priority.
-- uses: judged_tickets
SELECT status_label, priority_label, is_open, count(*) AS cnt FROM judged_tickets GROUP BY ALL
