-- Where each person's chain of managers ends.
-- uses: staff_golden_record, manager_chains
WITH tops AS (
    SELECT person, above, steps
    FROM (FROM manager_chains UNION ALL SELECT ms_graph_id, ms_graph_id, 0 FROM staff_golden_record)
    WHERE above IN (SELECT ms_graph_id FROM staff_golden_record WHERE manager_ms_graph_id IS NULL)
)
SELECT
    ms_graph_id,
    manager_ms_graph_id,
    CASE
        WHEN tops.above IS NOT NULL THEN 'rooted'
        WHEN ms_graph_id IN (SELECT person FROM manager_chains WHERE person = above) THEN 'in_cycle'
        ELSE 'under_cycle'
    END AS line_status,
    tops.above AS top_ms_graph_id,
    tops.steps::INTEGER AS depth
FROM staff_golden_record
LEFT JOIN tops ON tops.person = ms_graph_id
