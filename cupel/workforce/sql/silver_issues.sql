-- Each issue with the staff keys of its three roles.
-- uses: latest_issues, xref_all_systems
WITH tracker AS (SELECT * FROM xref_all_systems WHERE source_system = 'jira')
SELECT
    issue_id, project_key, status_name,
    a.staff_id AS assignee_staff_id, a.ms_graph_id AS assignee_ms_graph_id,
    r.staff_id AS reporter_staff_id, r.ms_graph_id AS reporter_ms_graph_id,
    c.staff_id AS creator_staff_id, c.ms_graph_id AS creator_ms_graph_id,
    _airbyte_extracted_at AS _source_updated_at
FROM latest_issues
LEFT JOIN tracker AS a ON a.source_user_id = assignee
LEFT JOIN tracker AS r ON r.source_user_id = reporter
LEFT JOIN tracker AS c ON c.source_user_id = creator
