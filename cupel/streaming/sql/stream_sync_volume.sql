-- Landed rows, unusable payloads and distinct tickets per day.
-- uses: typed_ticket_versions
SELECT
    raw_tickets._airbyte_emitted_at::DATE AS sync_date,
    count(*) AS landed_rows,
    count(*) - count(ticket_id) AS skipped_rows,
    count(DISTINCT ticket_id) AS distinct_tickets
FROM raw_tickets
LEFT JOIN typed_ticket_versions USING (_airbyte_ab_id)
GROUP BY ALL
