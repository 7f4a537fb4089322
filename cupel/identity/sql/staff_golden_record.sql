-- One row per internal person, with the manager resolved.
-- uses: latest_accounts
WITH kept AS (
    SELECT * FROM latest_accounts
    WHERE exclusion IS NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY email)
)
SELECT
    ms_graph_id, staff_id, erp_employee_id, email, first_name, last_name, display_name,
    job_title, department, manager_staff_id, manager_ms_graph_id, phone, is_active,
    _source_updated_at,
    TIMESTAMP '2025-06-30 07:00:00' AS _loaded_at,
    _loaded_at AS _updated_at
FROM kept
LEFT JOIN (SELECT staff_id, ms_graph_id FROM kept) AS bosses(manager_staff_id, manager_ms_graph_id)
    ON manager_ms_graph_id = manager_id
