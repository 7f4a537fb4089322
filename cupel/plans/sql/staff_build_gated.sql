-- Two gated runs: how each model would fare if built, and then which of them are held back.
-- A first load has unique keys and emails, so only missing logins and names can fail it.
-- uses: first_staff_load, staff_quality_report
WITH second_run AS (
    SELECT model, count(*) FILTER (status = 'error') AS failed
    FROM staff_quality_report
    GROUP BY model
),
if_built(run_no, turn, model, failed, built_rows) AS (
    SELECT 1, 1, 'bronze_users', sign(count(*) - count(userPrincipalName)), count(*)
    FROM raw_users WHERE _airbyte_extracted_at <= TIMESTAMP '2025-05-01 07:00:00'
    UNION ALL
    SELECT 1, 2, 'staff', sign(count(*) - count(display_name)), count(*) FROM first_staff_load
    UNION ALL
    SELECT 1, 3, 'xref', 0, count(*) FROM first_staff_load
    UNION ALL
    SELECT 2, 1, *, (SELECT count(*) FROM raw_users) FROM second_run WHERE model = 'bronze_users'
    UNION ALL
    SELECT 2, 2, *, (SELECT count(*) FROM staff_incremental_merge)
    FROM second_run WHERE model = 'staff'
    UNION ALL
    SELECT 2, 3, *, (SELECT count(*) FROM staff_xref) FROM second_run WHERE model = 'xref'
),
gated AS (
    SELECT *, sum(failed) OVER (PARTITION BY run_no ORDER BY turn) > failed AS is_skipped
    FROM if_built
)
SELECT
    run_no,
    model,
    CASE WHEN is_skipped THEN 'skipped' WHEN failed > 0 THEN 'error' ELSE 'pass' END AS status,
    if(is_skipped, NULL, failed)::INTEGER AS failed_rules,
    max(if(is_skipped, 0, built_rows)) OVER (PARTITION BY model ORDER BY run_no) AS row_count
FROM gated
