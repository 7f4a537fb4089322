-- The text of twenty payload keys, for every raw ticket row.
SELECT
    _airbyte_ab_id,
    _airbyte_emitted_at,
    ticket_id: payload ->> '$.id',
    unnest(from_json(payload, '{
        "subject": "text", "description": "text",
        "status": "text", "priority": "text", "source": "text",
        "requester_id": "text", "responder_id": "text", "group_id": "text", "department_id": "text",
        "category": "text", "sub_category": "text", "item_category": "text", "type": "text",
        "created_at": "text", "updated_at": "text", "due_by": "text", "fr_due_by": "text",
        "is_escalated": "text", "spam": "text"
    }')),
    _raw_json: _airbyte_data
FROM (SELECT *, try_cast(_airbyte_data AS JSON) AS payload FROM raw_tickets)
