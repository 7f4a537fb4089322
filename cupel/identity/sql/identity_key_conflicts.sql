-- The emails that have several ids in one system.
-- uses: staff_incremental_merge, xref_all_systems, staff_golden_record
SELECT source_system, email, count(*) AS id_count, list(id ORDER BY id) AS source_user_ids
FROM (
    SELECT 'microsoft_365' AS source_system, email, ms_graph_id AS id FROM staff_incremental_merge
    UNION ALL
    SELECT source_system, email, source_user_id
    FROM xref_all_systems
    JOIN staff_golden_record USING (ms_graph_id)
    WHERE source_system <> 'microsoft_365'
)
GROUP BY source_system, email
HAVING count(*) > 1
