-- Mean hours from creation to the first landed update that shows a ticket in hand.
-- Tickets that this update already shows finished are counted apart.
-- uses: typed_ticket_versions, silver_tickets
WITH sightings AS (
    SELECT ticket_id, updated_at AS seen_at, status_label IN ('Resolved', 'Closed') AS was_finished
    FROM typed_ticket_versions
    WHERE updated_at > created_at AND (responder_id IS NOT NULL OR status_code BETWEEN 3 AND 5)
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY seen_at, was_finished) = 1
),
judged AS (
    SELECT
        *,
        if(NOT was_finished, epoch_us(seen_at) - epoch_us(created_at), NULL) AS responded,
        if(was_finished, epoch_us(seen_at) - epoch_us(created_at), NULL) AS finished,
        if(NOT was_finished, seen_at <= first_response_due_by, NULL) AS in_time
    FROM silver_tickets AS tickets
    LEFT JOIN sightings ON sightings.ticket_id = tickets.ticket_id AND seen_at > created_at
    WHERE created_at IS NOT NULL
)
SELECT
    label AS priority_label,
    count(*) AS tickets,
    count(responded) AS responded_tickets,
    round(avg(responded) / 360e6) / 10 AS est_avg_hours_to_first_response,
    round(1000 * count(*) FILTER (in_time) / greatest(count(in_time), 1)) / 10
        AS est_pct_within_deadline,
    count(finished) AS first_seen_finished_tickets,
    round(avg(finished) / 360e6) / 10 AS avg_hours_until_seen_finished
FROM (SELECT *, unnest([priority_label, 'All']) AS label FROM judged)
GROUP BY label
