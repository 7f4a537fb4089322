-- Tickets per code without a label.
-- uses: silver_tickets
SELECT field, code, count(*) AS cnt
FROM (
    SELECT
        unnest(['status', 'priority', 'source']) AS field,
        unnest([status_code, priority_code, source_code])::VARCHAR AS code,
        unnest([status_label, priority_label, source_label]) AS label
    FROM silver_tickets
)
WHERE label = 'Unknown'
GROUP BY ALL
