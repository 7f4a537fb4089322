-- Tickets and their SLA outcome per month and requester department.
-- uses: judged_tickets, desk_people
SELECT
    date_trunc('month', created_at)::DATE AS month_start,
    department,
    count(*) AS total_tickets,
    count(DISTINCT requester_id) AS requesters,
    count(*) FILTER (is_finished) AS finished_tickets,
    count(*) FILTER (is_met) AS resolution_sla_met,
    round(1000 * resolution_sla_met / greatest(finished_tickets, 1)) / 10 AS resolution_sla_pct
FROM judged_tickets
LEFT JOIN desk_people ON account_id = requester_id::VARCHAR
GROUP BY month_start, department
