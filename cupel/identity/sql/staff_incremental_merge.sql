-- The staff table after a first load and a merge of the rows past its newest one.
-- uses: cleaned_users, first_staff_load
WITH first_load AS (FROM first_staff_load),
second_load AS (
    SELECT *, TIMESTAMP '2025-06-30 07:00:00' AS load_time
    FROM (
        SELECT * FROM cleaned_users
        WHERE _source_updated_at > (SELECT ifnull(max(_source_updated_at), 'epoch') FROM first_load)
        QUALIFY recency = max(recency) OVER (PARTITION BY ms_graph_id)
    )
    WHERE exclusion IS NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY email)
),
written AS (FROM first_load UNION ALL FROM second_load),
bosses AS (
    SELECT staff_id AS manager_staff_id, ms_graph_id AS manager_ms_graph_id, min(load_time) AS since
    FROM written
    GROUP BY ALL
)
SELECT
    ms_graph_id, staff_id, erp_employee_id, email, first_name, last_name, display_name,
    job_title, department, manager_staff_id, manager_ms_graph_id, phone, is_active,
    _source_updated_at,
    min(load_time) OVER (PARTITION BY ms_graph_id) AS _loaded_at,
    load_time AS _updated_at
FROM written
LEFT JOIN bosses ON manager_ms_graph_id = manager_id AND since <= load_time
QUALIFY load_time = max(load_time) OVER (PARTITION BY ms_graph_id)
