-- The rows, periods and percentage ranges of the SLA report.
-- uses: sla_performance
SELECT
    period_type,
    count(*) AS report_rows,
    min(period_start) AS first_period,
    max(period_start) AS last_period,
    min(resolution_sla_pct) AS min_resolution_sla_pct,
    max(resolution_sla_pct) AS max_resolution_sla_pct,
    min(first_response_sla_pct) AS min_first_response_sla_pct,
    max(first_response_sla_pct) AS max_first_response_sla_pct
FROM sla_performance
GROUP BY period_type
