-- The figures of the day before the run.
-- uses: daily_metrics
SELECT * FROM daily_metrics WHERE metric_date = DATE '2025-06-29'
