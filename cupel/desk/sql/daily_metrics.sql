-- The figures of each day, each asked of the tickets separately.
-- uses: report_days, judged_tickets
SELECT
    metric_date,
    born.total AS tickets_created,
    touched.resolved AS tickets_resolved,
    touched.closed AS tickets_closed,
    touched.tenths / 10 AS avg_hours_to_resolution,
    (SELECT count(*) FROM judged_tickets WHERE is_open AND created_at::DATE <= metric_date)
        AS open_ticket_backlog,
    born.escalated AS escalated_tickets_created,
    born.pressing AS high_urgent_tickets_created,
    coalesce(round(1000 * born.same_day / nullif(born.total, 0)) / 10, 0) AS pct_resolved_same_day,
    TIMESTAMP '2025-06-30 07:00:00' AS _gold_built_at
FROM
    report_days,
    LATERAL (
        SELECT
            count(*) AS total,
            count(*) FILTER (is_escalated) AS escalated,
            count(*) FILTER (priority_code BETWEEN 3 AND 4) AS pressing,
            count(*) FILTER (is_finished AND updated_at::DATE = created_at::DATE) AS same_day
        FROM judged_tickets
        WHERE created_at::DATE = metric_date
    ) AS born,
    LATERAL (
        SELECT
            count(*) FILTER (status_code = 4) AS resolved,
            count(*) FILTER (status_code = 5) AS closed,
            round(avg(micros) FILTER (status_code = 4) / 360e6)::BIGINT AS tenths
        FROM judged_tickets
        WHERE updated_at::DATE = metric_date
    ) AS touched
