-- Each dated ticket's features, with the earlier tickets counted in a range window.
-- uses: judged_tickets
SELECT
    ticket_id, category, group_id, source_label,
    isodow(created_at)::INTEGER AS created_weekday,
    hour(created_at)::INTEGER AS created_hour,
    (epoch_us(due_by) - epoch_us(created_at)) / 1e6 / 3600 AS allowed_hours,
    CASE WHEN requester_id IS NOT NULL THEN count(*) OVER (
        PARTITION BY requester_id ORDER BY created_at
        RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) END AS requester_tickets_30d,
    CASE WHEN group_id IS NOT NULL THEN count(*) OVER (
        PARTITION BY group_id ORDER BY created_at
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) END AS group_tickets_24h,
    CASE WHEN is_finished THEN updated_at > due_by END AS is_breached
FROM judged_tickets
WHERE created_at IS NOT NULL
