-- Every row of the four account tables with its address; a greater recency is a later version.
SELECT
    source_system,
    source_user_id,
    nullif(lower(trim(email, ' ')), '') AS address,
    row_number() OVER (ORDER BY extracted_at, raw_id, address NULLS FIRST) AS recency
FROM (
    SELECT 'freshservice', account_id, email, _airbyte_extracted_at, _airbyte_raw_id
    FROM raw_desk_users
    UNION ALL
    SELECT 'hubspot', hubspot_owner_id, email, _airbyte_extracted_at, _airbyte_raw_id
    FROM raw_deal_owners
    UNION ALL
    SELECT 'jira', account_id, email, _airbyte_extracted_at, _airbyte_raw_id FROM raw_issue_users
    UNION ALL
    SELECT 'erp_legacy', erp_employee_id, email, NULL, NULL FROM erp_employees
) AS accounts(source_system, source_user_id, email, extracted_at, raw_id)
