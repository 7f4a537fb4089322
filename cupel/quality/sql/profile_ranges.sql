-- The extremes of the four timestamp fields.
-- uses: bronze_ticket_cells
SELECT
    column_name,
    min(cell) AS min_text,
    max(cell) AS max_text,
    min(moment) AS min_time,
    max(moment) AS max_time
FROM (SELECT unnest(['created_at', 'updated_at', 'due_by', 'fr_due_by']) AS column_name)
LEFT JOIN (
    SELECT *, try_cast(regexp_extract(
        cell, '^(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[\d:.]+)?)(Z|[-+]\d\d(:?\d\d)?)?$', 1
    ) AS TIMESTAMP) AS moment
    FROM bronze_ticket_cells
) USING (column_name)
GROUP BY column_name
