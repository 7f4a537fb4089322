-- Weekly sums, each week compared with the eight before it.
-- uses: daily_metrics
WITH weeks AS (
    SELECT
        date_trunc('week', metric_date)::DATE AS week_start,
        sum(COLUMNS('^(escalated_)?tickets_'))::BIGINT
    FROM daily_metrics
    GROUP BY week_start
)
SELECT
    *,
    tickets_created - lag(tickets_created) OVER (ORDER BY week_start) AS created_change,
    CASE WHEN count(*) OVER earlier = 8 AND count(DISTINCT tickets_created) OVER earlier > 1 THEN
        (tickets_created - avg(tickets_created) OVER earlier) / stddev(tickets_created) OVER earlier
    END AS created_zscore
FROM weeks
WINDOW earlier AS (ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
