-- Created and resolved tickets in the latest twelve periods of each grain.
-- uses: daily_metrics
SELECT
    grain,
    date_trunc(grain, metric_date)::DATE AS period_start,
    sum(tickets_created)::BIGINT AS created,
    sum(tickets_resolved)::BIGINT AS resolved
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM daily_metrics)
GROUP BY grain, period_start
QUALIFY row_number() OVER (PARTITION BY grain ORDER BY period_start DESC) <= 12
