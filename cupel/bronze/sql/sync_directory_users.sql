-- The fetched members as typed rows.
-- uses: directory_records
SELECT
    page_id,
    element_index,
    _airbyte_raw_id,
    _airbyte_extracted_at,
    unnest(from_json(item, '{
        "id": "text", "displayName": "text", "givenName": "text", "surname": "text",
        "userPrincipalName": "text", "mail": "text", "mailNickname": "text",
        "jobTitle": "text", "department": "text", "companyName": "text", "employeeId": "text",
        "officeLocation": "text", "mobilePhone": "text", "streetAddress": "text", "city": "text",
        "state": "text", "postalCode": "text", "country": "text", "userType": "text",
        "preferredLanguage": "text", "createdDateTime": "text", "lastPasswordChangeDateTime": "text"
    }')),
    CASE WHEN json_type(item, '$.accountEnabled') = 'BOOLEAN'
        THEN (item ->> '$.accountEnabled') = 'true'
    END AS accountEnabled,
    unnest(from_json(item, '{
        "businessPhones": ["text"],
        "identities": [{"signInType": "text", "issuer": "text", "issuerAssignedId": "text"}]
    }')),
    item ->> '$.manager.id' AS manager_id
FROM directory_records
WHERE stream_name = 'users'
