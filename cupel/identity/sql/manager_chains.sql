-- Every pair of a person and someone above them, walked one step at a time.
-- uses: staff_golden_record
WITH RECURSIVE walk(person, above, visited) AS (
    SELECT ms_graph_id, manager_ms_graph_id, [manager_ms_graph_id]
    FROM staff_golden_record
    WHERE manager_ms_graph_id IS NOT NULL
    UNION ALL
    SELECT person, manager_ms_graph_id, list_append(visited, manager_ms_graph_id)
    FROM walk
    JOIN staff_golden_record ON ms_graph_id = above
    WHERE NOT list_contains(visited, manager_ms_graph_id)
)
SELECT person, above, len(visited) AS steps FROM walk
