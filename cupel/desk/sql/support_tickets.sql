-- Each ticket with its group, requester and agent by name.
-- uses: silver_tickets, desk_people
SELECT
    ticket_id, subject, status_label, priority_label, category, created_at, group_name,
    requester.display_name AS requester_name,
    requester.email AS requester_email,
    requester.department AS requester_department,
    requester.is_active AS requester_is_active,
    agent.display_name AS agent_name,
    agent.email AS agent_email,
    agent.department AS agent_department,
    agent.is_active AS agent_is_active,
    agent.manager_display_name AS agent_manager_name
FROM silver_tickets
LEFT JOIN desk_groups ON desk_groups.group_id = silver_tickets.group_id::VARCHAR
LEFT JOIN desk_people AS requester ON requester.account_id = requester_id::VARCHAR
LEFT JOIN desk_people AS agent ON agent.account_id = responder_id::VARCHAR
