-- The age of each raw table's newest row.
SELECT
    table_name,
    newest_at,
    round(epoch_us(TIMESTAMP '2025-06-30 07:00:00' - newest_at) / 360e6)::BIGINT / 10 AS age_hours,
    CASE
        WHEN newest_at + INTERVAL 36 HOUR >= TIMESTAMP '2025-06-30 07:00:00' THEN 'pass'
        WHEN newest_at + INTERVAL 72 HOUR >= TIMESTAMP '2025-06-30 07:00:00' THEN 'warn'
        ELSE 'error'
    END AS status
FROM (
    SELECT 'raw_tickets', max(_airbyte_emitted_at) FROM raw_tickets
    UNION ALL SELECT 'raw_users', max(_airbyte_extracted_at) FROM raw_users
    UNION ALL SELECT 'raw_contacts', max(_airbyte_extracted_at) FROM raw_contacts
    UNION ALL SELECT 'raw_deals', max(_airbyte_extracted_at) FROM raw_deals
    UNION ALL SELECT 'raw_deal_owners', max(_airbyte_extracted_at) FROM raw_deal_owners
    UNION ALL SELECT 'raw_issues', max(_airbyte_extracted_at) FROM raw_issues
    UNION ALL SELECT 'raw_issue_users', max(_airbyte_extracted_at) FROM raw_issue_users
    UNION ALL SELECT 'raw_desk_users', max(_airbyte_extracted_at) FROM raw_desk_users
) AS newest(table_name, newest_at)
