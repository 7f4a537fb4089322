-- Open tickets per day and group, with every open state listed on each day that it lasted.
-- uses: typed_ticket_versions
WITH states AS (
    SELECT *, lead(updated_at::DATE) OVER (PARTITION BY ticket_id ORDER BY updated_at, recency)
        AS replaced_on
    FROM typed_ticket_versions
    WHERE updated_at IS NOT NULL
),
open_days AS (
    SELECT group_id, status_code, unnest(generate_series(
        updated_at::DATE, least(replaced_on - 1, DATE '2025-06-30'), INTERVAL 1 DAY
    ))::DATE AS snapshot_date
    FROM states
    WHERE status_code IN (2, 3)
)
SELECT
    snapshot_date,
    group_id,
    count(*) AS open_tickets,
    count(*) FILTER (status_code = 3) AS pending_tickets
FROM open_days
GROUP BY ALL
