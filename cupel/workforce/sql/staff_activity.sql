-- Each person's records, counted by role.
-- uses: staff_golden_record, role_holders
SELECT
    ms_graph_id, email, department, is_active,
    count(*) FILTER (user_role = 'requester') AS tickets_requested,
    count(*) FILTER (user_role = 'agent') AS tickets_assigned,
    count(*) FILTER (user_role = 'agent' AND is_unfinished) AS open_tickets_assigned,
    count(*) FILTER (user_role = 'owner') AS deals_owned,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS deal_amount,
    count(*) FILTER (user_role = 'assignee') AS issues_assigned,
    count(*) FILTER (user_role = 'reporter') AS issues_reported,
    count(*) FILTER (user_role = 'creator') AS issues_created
FROM staff_golden_record
LEFT JOIN role_holders USING (ms_graph_id)
GROUP BY ALL
