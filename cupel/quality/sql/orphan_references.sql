-- Named requesters, agents, groups and managers that do not exist.
-- uses: silver_tickets, staff_golden_record, latest_accounts
SELECT relation, missing_id, count(*) AS child_rows
FROM (
    SELECT 'ticket_requester' AS relation, requester_id::VARCHAR AS missing_id
    FROM silver_tickets ANTI JOIN raw_desk_users ON account_id = requester_id::VARCHAR
    UNION ALL
    SELECT 'ticket_agent', responder_id::VARCHAR
    FROM silver_tickets ANTI JOIN raw_desk_users ON account_id = responder_id::VARCHAR
    UNION ALL
    SELECT 'ticket_group', group_id::VARCHAR
    FROM silver_tickets WHERE group_id::VARCHAR NOT IN (SELECT group_id FROM desk_groups)
    UNION ALL
    SELECT 'staff_manager', manager_id
    FROM staff_golden_record JOIN latest_accounts USING (ms_graph_id)
    WHERE manager_ms_graph_id IS NULL
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
