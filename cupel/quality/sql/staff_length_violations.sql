-- Golden record values beyond their column's width.
-- uses: staff_golden_record
SELECT person AS ms_graph_id, column_name, length(cell)::INTEGER AS actual_length, max_length
FROM (
    FROM (SELECT ms_graph_id AS person, COLUMNS(*)::VARCHAR FROM staff_golden_record)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE person)))
)
JOIN (VALUES
    ('ms_graph_id', 255), ('erp_employee_id', 100), ('email', 320), ('first_name', 150),
    ('last_name', 150), ('display_name', 300), ('job_title', 255), ('department', 255),
    ('phone', 50)
) AS widths(column_name, max_length) USING (column_name)
WHERE length(cell) > max_length
