-- Each required value that a ticket lacks, and each code outside its range.
-- uses: silver_tickets
SELECT ticket_id, column_name, 'not_null' AS rule, NULL::INTEGER AS bad_code
FROM (
    SELECT ticket_id, COLUMNS([
        'subject', 'status_code', 'priority_code', 'created_at', 'updated_at', 'is_escalated',
        'is_spam'
    ]) IS NULL
    FROM silver_tickets
)
UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE ticket_id)))
WHERE is_missing
UNION ALL
SELECT ticket_id, 'status_code', 'accepted_values', status_code
FROM silver_tickets WHERE status_code NOT BETWEEN 2 AND 5
UNION ALL
SELECT ticket_id, 'priority_code', 'accepted_values', priority_code
FROM silver_tickets WHERE priority_code NOT BETWEEN 1 AND 4
