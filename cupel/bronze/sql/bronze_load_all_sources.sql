-- What each of two runs adds to every bronze table, and how fresh the table then is.
WITH runs(run_no, run_time, cut_off) AS (
    VALUES
        (1, TIMESTAMP '2025-05-01 07:00:00', TIMESTAMP '2025-05-01 07:00:00'),
        (2, TIMESTAMP '2025-06-30 07:00:00', TIMESTAMP 'infinity')
),
fetches(table_name, times) AS (
    SELECT 'raw_tickets', list(_airbyte_emitted_at) FROM raw_tickets
    UNION ALL SELECT 'raw_users', list(_airbyte_extracted_at) FROM raw_users
    UNION ALL SELECT 'raw_contacts', list(_airbyte_extracted_at) FROM raw_contacts
    UNION ALL SELECT 'raw_deals', list(_airbyte_extracted_at) FROM raw_deals
    UNION ALL SELECT 'raw_deal_owners', list(_airbyte_extracted_at) FROM raw_deal_owners
    UNION ALL SELECT 'raw_issues', list(_airbyte_extracted_at) FROM raw_issues
    UNION ALL SELECT 'raw_issue_users', list(_airbyte_extracted_at) FROM raw_issue_users
    UNION ALL SELECT 'raw_desk_users', list(_airbyte_extracted_at) FROM raw_desk_users
),
stored AS (
    SELECT
        *,
        [fetched FOR fetched IN times IF fetched <= cut_off] AS landed,
        coalesce(len(landed), 0) AS row_count,
        list_max(landed) AS newest_at
    FROM runs, fetches
)
SELECT
    run_no,
    table_name,
    row_count - lag(row_count, 1, 0) OVER (PARTITION BY table_name ORDER BY run_no) AS rows_written,
    row_count,
    newest_at,
    CASE
        WHEN newest_at + INTERVAL 36 HOUR >= run_time THEN 'pass'
        WHEN newest_at + INTERVAL 72 HOUR >= run_time THEN 'warn'
        ELSE 'error'
    END AS status
FROM stored
UNION ALL
SELECT run_no, table_name, row_count, row_count, NULL, NULL
FROM runs, (
    SELECT 'erp_employees', count(*) FROM erp_employees
    UNION ALL SELECT 'desk_groups', count(*) FROM desk_groups
) AS replaced(table_name, row_count)
