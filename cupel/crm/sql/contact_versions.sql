-- Every raw contact with an id, typed; a greater recency is a later version.
SELECT
    contact_id: payload ->> '$.Id',
    email: payload ->> '$.Email',
    first_name: payload ->> '$.FirstName',
    last_name: payload ->> '$.LastName',
    created_at: try_cast(regexp_extract(payload ->> '$.CreatedDate', local_time) AS TIMESTAMP),
    updated_at: try_cast(regexp_extract(payload ->> '$.LastModifiedDate', local_time) AS TIMESTAMP),
    _airbyte_extracted_at,
    _airbyte_loaded_at,
    recency: row_number() OVER (ORDER BY _airbyte_extracted_at, _airbyte_raw_id)
FROM (
    SELECT
        *,
        try_cast(_airbyte_data AS JSON) AS payload,
        '^\d{4}-\d\d-\d\d([T ][\d:.]+|$)' AS local_time
    FROM raw_contacts
)
WHERE contact_id IS NOT NULL
