-- Silver tickets with the run time and the judgements that the reports share.
-- uses: silver_tickets
SELECT
    *,
    TIMESTAMP '2025-06-30 07:00:00' AS run_time,
    coalesce(status_code BETWEEN 2 AND 3, false) AS is_open,
    coalesce(status_code BETWEEN 4 AND 5, false) AS is_finished,
    is_open AND coalesce(due_by < run_time, false) AS is_overdue,
    is_finished AND (due_by IS NULL OR coalesce(updated_at <= due_by, false)) AS is_met,
    coalesce(first_response_due_by < run_time, false) AS is_response_late,
    epoch_us(updated_at) - epoch_us(created_at) AS micros
FROM silver_tickets
