-- The merged and the rebuilt tables, compared cell by cell.
-- uses: silver_tickets, silver_tickets_incremental, staff_golden_record, staff_incremental_merge
WITH versions(entity, entity_id, is_merged, content) AS (
    SELECT 'ticket', ticket_id::VARCHAR, true, to_json(t) FROM silver_tickets_incremental AS t
    UNION ALL SELECT 'ticket', ticket_id::VARCHAR, false, to_json(t) FROM silver_tickets AS t
    UNION ALL SELECT 'staff', ms_graph_id, true, to_json(s) FROM staff_incremental_merge AS s
    UNION ALL SELECT 'staff', ms_graph_id, false, to_json(s) FROM staff_golden_record AS s
),
pairs AS (
    SELECT
        entity,
        entity_id,
        any_value(content) FILTER (is_merged) AS merged,
        any_value(content) FILTER (NOT is_merged) AS rebuilt
    FROM versions
    GROUP BY ALL
),
compared AS (
    SELECT
        entity,
        entity_id,
        if(merged IS NULL, 'missing', if(rebuilt IS NULL, 'extra', 'changed')) AS drift,
        if(drift = 'changed', list_sort([
            name FOR name IN json_keys(merged)
            IF NOT regexp_matches(name, '^_|staff_id$')
                AND (merged ->> name) IS DISTINCT FROM (rebuilt ->> name)
        ]), []) AS changed_columns
    FROM pairs
)
SELECT * FROM compared WHERE drift <> 'changed' OR len(changed_columns) > 0
