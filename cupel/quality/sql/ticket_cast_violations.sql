-- Payloads that are no object or have no id, and values that do not fit their type.
-- uses: bronze_tickets
WITH judged AS (
    SELECT *, coalesce(json_type(try_cast(_raw_json AS JSON)) = 'OBJECT', false) AS is_object
    FROM bronze_tickets
),
cells AS (
    SELECT _airbyte_ab_id, field, raw_value, regexp_extract(raw_value, '^\s*[-+]?\d+\s*$') AS digits
    FROM (SELECT * RENAME ticket_id AS id FROM bronze_tickets)
    UNPIVOT (raw_value FOR field IN (
        id, requester_id, responder_id, group_id, department_id, status, priority, source,
        is_escalated, spam, created_at, updated_at, due_by, fr_due_by
    ))
)
SELECT _airbyte_ab_id, 'payload' AS field, 'not_an_object' AS problem, _raw_json AS raw_value
FROM judged WHERE NOT is_object
UNION ALL
SELECT _airbyte_ab_id, 'id', 'missing', NULL FROM judged WHERE is_object AND ticket_id IS NULL
UNION ALL
SELECT _airbyte_ab_id, field, 'unreadable', raw_value
FROM cells
WHERE CASE
    WHEN field LIKE '%id' THEN try_cast(digits AS BIGINT) IS NULL
    WHEN field IN ('status', 'priority', 'source') THEN try_cast(digits AS INTEGER) IS NULL
    WHEN field IN ('is_escalated', 'spam') THEN raw_value NOT IN ('true', 'false')
    ELSE try_cast(regexp_extract(
        raw_value, '^(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[\d:.]+)?)(Z|[-+]\d\d(:?\d\d)?)?$', 1
    ) AS TIMESTAMP) IS NULL
END
