-- Per department and system, the people with an account there.
-- uses: staff_golden_record, xref_all_systems
WITH wanted AS (
    SELECT *, unnest(['freshservice', 'hubspot', 'jira', 'erp_legacy']) AS source_system
    FROM staff_golden_record
)
SELECT
    department,
    source_system,
    count(DISTINCT ms_graph_id) FILTER (is_active) AS active_staff,
    count(DISTINCT xref.staff_id) FILTER (is_active) AS active_mapped,
    count(DISTINCT xref.staff_id) FILTER (NOT is_active) AS inactive_mapped,
    coalesce(round(1000 * active_mapped / nullif(active_staff, 0)) / 10, 0) AS coverage_pct
FROM wanted
LEFT JOIN xref_all_systems AS xref USING (ms_graph_id, source_system)
GROUP BY department, source_system
