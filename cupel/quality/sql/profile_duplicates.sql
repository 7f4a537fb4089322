-- The twenty most repeated ticket ids.
-- uses: bronze_tickets
SELECT *, row_number() OVER (ORDER BY occurrences DESC, ticket_id NULLS FIRST)::INTEGER AS row_no
FROM (SELECT ticket_id, count(*) AS occurrences FROM bronze_tickets GROUP BY ALL)
WHERE occurrences > 1
QUALIFY row_no <= 20
