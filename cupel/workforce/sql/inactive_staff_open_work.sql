-- Unfinished records that inactive people hold.
-- uses: dim_staff, role_holders
SELECT work_type, work_id, ms_graph_id, email, manager_email
FROM role_holders
JOIN dim_staff USING (ms_graph_id)
WHERE is_unfinished AND NOT is_active AND user_role IN ('agent', 'owner', 'assignee')
