-- Every day from the first ticket's creation through the day of the run.
-- uses: silver_tickets
SELECT unnest(generate_series(min(created_at)::DATE, DATE '2025-06-30', INTERVAL 1 DAY))::DATE
    AS metric_date
FROM silver_tickets
