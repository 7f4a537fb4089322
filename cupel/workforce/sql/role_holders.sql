-- Every role on a current record, with its account and the person it maps to, if any.
-- uses: judged_tickets, latest_deals, latest_issues, xref_all_systems
SELECT roles.*, ms_graph_id
FROM (
    SELECT
        'freshservice', unnest(['requester', 'agent']),
        unnest([requester_id, responder_id])::VARCHAR,
        'ticket', ticket_id::VARCHAR, is_open, NULL
    FROM judged_tickets
    UNION ALL
    SELECT
        'hubspot', 'owner', hubspot_owner_id,
        'deal', deal_id, ifnull(stage, '') NOT IN ('closed_won', 'closed_lost'), amount
    FROM latest_deals
    UNION ALL
    SELECT
        'jira', unnest(['assignee', 'reporter', 'creator']), unnest([assignee, reporter, creator]),
        'issue', issue_id, ifnull(status_name, '') <> 'Done', NULL
    FROM latest_issues
) AS roles(source_system, user_role, source_user_id, work_type, work_id, is_unfinished, amount)
LEFT JOIN xref_all_systems USING (source_system, source_user_id)
WHERE source_user_id IS NOT NULL
