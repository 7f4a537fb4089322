-- The four headline figures.
-- uses: judged_tickets
SELECT
    count(*) FILTER (is_open) AS open_tickets,
    round(avg(micros) FILTER (status_code = 4) / 360e6)::BIGINT / 10 AS avg_hours_to_resolution,
    round(1000 * count(*) FILTER (is_met) / greatest(count(*) FILTER (is_finished), 1)) / 10
        AS resolution_sla_pct,
    count(*) FILTER (created_at::DATE = run_time::DATE) AS tickets_created_today
FROM judged_tickets
