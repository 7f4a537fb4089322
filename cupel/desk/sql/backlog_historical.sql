-- For each day, the tickets created by then that are open now or were updated later.
-- uses: report_days, judged_tickets
SELECT
    *,
    open_ticket_backlog - lag(open_ticket_backlog, 1, 0) OVER (ORDER BY metric_date) AS net_change
FROM (
    SELECT metric_date, (
        SELECT count(*) FROM judged_tickets
        WHERE created_at::DATE <= metric_date AND (is_open OR updated_at::DATE > metric_date)
    ) AS open_ticket_backlog
    FROM report_days
)
