-- Each landed version's times that are in the future or out of order.
-- uses: typed_ticket_versions
SELECT
    _airbyte_ab_id, 'created_in_future' AS rule, ticket_id,
    created_at AS checked_time, _airbyte_emitted_at AS limit_time
FROM typed_ticket_versions WHERE created_at > _airbyte_emitted_at
UNION ALL
SELECT _airbyte_ab_id, 'updated_in_future', ticket_id, updated_at, _airbyte_emitted_at
FROM typed_ticket_versions WHERE updated_at > _airbyte_emitted_at
UNION ALL
SELECT _airbyte_ab_id, 'updated_before_created', ticket_id, updated_at, created_at
FROM typed_ticket_versions WHERE updated_at < created_at
UNION ALL
SELECT _airbyte_ab_id, 'due_before_created', ticket_id, due_by, created_at
FROM typed_ticket_versions WHERE due_by < created_at
