-- The runs of equal status among each ticket's versions.
-- uses: typed_ticket_versions
WITH states AS (
    SELECT * FROM typed_ticket_versions
    WHERE updated_at IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY ticket_id, updated_at)
),
changes AS (
    SELECT *, lag(status_label) OVER (PARTITION BY ticket_id ORDER BY updated_at) AS came_from
    FROM states
    QUALIFY came_from IS DISTINCT FROM status_label
)
SELECT
    ticket_id,
    row_number() OVER in_order::INTEGER AS span_no,
    status_label,
    updated_at AS valid_from,
    lead(updated_at) OVER in_order AS valid_to,
    (epoch_us(valid_to) - epoch_us(valid_from)) / 1e6 / 3600 AS hours_in_status,
    status_label IN ('Open', 'Pending') AND ifnull(came_from, '') IN ('Resolved', 'Closed')
        AS is_reopen
FROM changes
WINDOW in_order AS (PARTITION BY ticket_id ORDER BY updated_at)
