-- Every landed version with a readable id, typed; a greater recency was fetched later.
-- uses: bronze_tickets
WITH cast_values AS (
    SELECT
        _airbyte_ab_id,
        _airbyte_emitted_at,
        description,
        nullif(trim(COLUMNS('^(subject|type|.*category)$'), ' '), ''),
        try_cast(regexp_extract(COLUMNS('^[a-z]+_id$'), '^\s*[-+]?\d+\s*$') AS BIGINT),
        try_cast(regexp_extract(COLUMNS('^(status|priority|source)$'), '^\s*[-+]?\d+\s*$') AS INT),
        try_cast(regexp_extract(COLUMNS('^(is_escalated|spam)$'), '^(true|false)$') AS BOOLEAN),
        try_cast(regexp_extract(
            COLUMNS('^(created_at|updated_at|due_by|fr_due_by)$'),
            '^(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[\d:.]+)?)(Z|[-+]\d\d(:?\d\d)?)?$', 1
        ) AS TIMESTAMP)
    FROM bronze_tickets
)
SELECT
    ticket_id,
    subject,
    description,
    status AS status_code,
    ifnull(MAP {2: 'Open', 3: 'Pending', 4: 'Resolved', 5: 'Closed'}[status], 'Unknown')
        AS status_label,
    priority AS priority_code,
    ifnull(MAP {1: 'Low', 2: 'Medium', 3: 'High', 4: 'Urgent'}[priority], 'Unknown')
        AS priority_label,
    source AS source_code,
    ifnull(MAP {
        1: 'Email', 2: 'Portal', 3: 'Phone', 7: 'Chat', 9: 'Feedback Widget', 10: 'Yammer'
    }[source], 'Unknown') AS source_label,
    type AS ticket_type,
    category, sub_category, item_category,
    requester_id, responder_id, group_id, department_id,
    is_escalated,
    spam AS is_spam,
    created_at, updated_at, due_by,
    fr_due_by AS first_response_due_by,
    _airbyte_emitted_at,
    _airbyte_ab_id,
    row_number() OVER (ORDER BY _airbyte_emitted_at, _airbyte_ab_id) AS recency
FROM cast_values
WHERE ticket_id IS NOT NULL
