-- Filled and blank cells per field.
-- uses: bronze_ticket_cells, bronze_tickets
SELECT
    column_name,
    (SELECT count(*) FROM raw_tickets) AS total_rows,
    count(cell) AS non_null_rows,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_rows
FROM (
    FROM (SELECT count(COLUMNS('^[a-z]')) FROM bronze_tickets)
    UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
)
LEFT JOIN bronze_ticket_cells USING (column_name)
GROUP BY column_name
