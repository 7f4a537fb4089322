-- The twenty tests of bronze users, staff and the cross-reference, over a list of all cells.
-- uses: bronze_users, staff_incremental_merge, staff_xref
WITH cells AS (
    SELECT 'bronze_users' AS model, *
    FROM (SELECT user_id, user_principal_name FROM bronze_users)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staff', * FROM (SELECT COLUMNS(*)::VARCHAR FROM staff_incremental_merge)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'xref', * FROM (SELECT COLUMNS(*)::VARCHAR FROM staff_xref)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
rules AS (
    SELECT model, unnest(names) AS column_name, rule
    FROM (VALUES
        ('bronze_users', 'not_null', ['user_id', 'user_principal_name']),
        ('staff', 'unique', ['staff_id', 'ms_graph_id', 'email']),
        ('staff', 'not_null', ['staff_id', 'ms_graph_id', 'email', 'display_name', 'is_active']),
        ('staff', 'not_null', ['_source_updated_at', '_loaded_at', '_updated_at']),
        ('xref', 'unique', ['surrogate_key']),
        ('xref', 'not_null', ['surrogate_key', 'staff_id', 'source_system', 'source_user_id']),
        ('xref', 'relationships', ['staff_id']),
        ('xref', 'accepted_values', ['source_system'])
    ) AS listed(model, rule, names)
)
SELECT
    model,
    column_name,
    rule,
    coalesce(sum(CASE
        WHEN rule = 'not_null' AND cell IS NULL THEN n
        WHEN rule = 'unique' AND cell IS NOT NULL AND n > 1 THEN 1
        WHEN rule = 'accepted_values' AND cell <> 'microsoft_365' THEN 1
        WHEN rule = 'relationships' AND NOT is_staff_id THEN n
    END), 0)::BIGINT AS failures,
    if(failures = 0, 'pass', if(rule = 'accepted_values', 'warn', 'error')) AS status
FROM rules
LEFT JOIN (
    SELECT *, cell IN (SELECT staff_id FROM staff_incremental_merge) AS is_staff_id
    FROM (SELECT model, column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
) USING (model, column_name)
GROUP BY model, column_name, rule
