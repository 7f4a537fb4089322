-- The top-level keys of ticket and contact payloads.
WITH payloads(table_name, seen_at, payload, modelled) AS (
    SELECT 'raw_tickets', _airbyte_emitted_at, try_cast(_airbyte_data AS JSON), [
        'id', 'subject', 'description', 'status', 'priority', 'source',
        'requester_id', 'responder_id', 'group_id', 'department_id',
        'category', 'sub_category', 'item_category', 'type',
        'created_at', 'updated_at', 'due_by', 'fr_due_by', 'is_escalated', 'spam'
    ]
    FROM raw_tickets
    UNION ALL
    SELECT 'raw_contacts', _airbyte_extracted_at, try_cast(_airbyte_data AS JSON), [
        'Id', 'Email', 'FirstName', 'LastName', 'CreatedDate', 'LastModifiedDate'
    ]
    FROM raw_contacts
)
SELECT
    table_name,
    field_name,
    count(*) AS row_count,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen,
    bool_or(list_contains(modelled, field_name)) AS is_modelled
FROM (SELECT *, unnest(list_distinct(json_keys(payload))) AS field_name FROM payloads)
GROUP BY table_name, field_name
