-- Rows per value of the four coded fields.
-- uses: bronze_ticket_cells
SELECT column_name AS field, cell AS field_value, count(*) AS cnt
FROM bronze_ticket_cells
WHERE column_name IN ('status', 'priority', 'source', 'type')
GROUP BY ALL
