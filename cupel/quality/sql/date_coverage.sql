-- The span and gaps of three daily series.
-- uses: report_days, silver_tickets
WITH days AS (
    SELECT *, day - lag(day) OVER (PARTITION BY series ORDER BY day) - 1 AS gap
    FROM (
        SELECT 'metric_days' AS series, metric_date AS day FROM report_days
        UNION SELECT 'creation_days', created_at::DATE FROM silver_tickets
        UNION SELECT 'sync_days', _airbyte_emitted_at::DATE FROM raw_tickets
    )
    WHERE day <= DATE '2025-06-30'
)
SELECT
    series,
    min(day) AS first_day,
    max(day) AS last_day,
    coalesce(max(day) - min(day) + 1, 0) AS expected_days,
    count(day) AS actual_days,
    coalesce(sum(gap), 0)::BIGINT AS missing_days,
    coalesce(max(gap), 0) AS longest_gap
FROM (SELECT unnest(['metric_days', 'creation_days', 'sync_days']) AS series)
LEFT JOIN days USING (series)
GROUP BY series
