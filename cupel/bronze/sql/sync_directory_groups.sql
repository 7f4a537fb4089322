-- The fetched groups as typed rows. A flag is read from its JSON text, so a quoted one is null.
-- uses: directory_records
SELECT
    page_id,
    element_index,
    _airbyte_raw_id,
    _airbyte_extracted_at,
    unnest(from_json(item, '{
        "id": "text", "displayName": "text", "description": "text",
        "mail": "text", "mailNickname": "text",
        "createdDateTime": "text", "renewedDateTime": "text",
        "membershipRule": "text", "membershipRuleProcessingState": "text",
        "onPremisesDomainName": "text", "onPremisesLastSyncDateTime": "text",
        "onPremisesNetBiosName": "text", "onPremisesSamAccountName": "text",
        "onPremisesSecurityIdentifier": "text", "securityIdentifier": "text", "visibility": "text"
    }')),
    try_cast((item -> '$.isAssignableToRole')::VARCHAR AS BOOLEAN) AS isAssignableToRole,
    try_cast((item -> '$.mailEnabled')::VARCHAR AS BOOLEAN) AS mailEnabled,
    try_cast((item -> '$.onPremisesSyncEnabled')::VARCHAR AS BOOLEAN) AS onPremisesSyncEnabled,
    try_cast((item -> '$.securityEnabled')::VARCHAR AS BOOLEAN) AS securityEnabled,
    unnest(from_json(item, '{
        "creationOptions": ["text"], "groupTypes": ["text"], "proxyAddresses": ["text"],
        "resourceBehaviorOptions": ["text"], "resourceProvisioningOptions": ["text"]
    }')),
    from_json(item -> '$.onPremisesProvisioningErrors', '["json"]')::VARCHAR[]
        AS onPremisesProvisioningErrors,
    from_json(replace(item -> '$.serviceProvisioningErrors', '"@odata.type":', '"odata_type":'), '[{
        "odata_type": "text", "createdDateTime": "text", "isResolved": "boolean",
        "serviceInstance": "text", "errorDetail": "text"
    }]') AS serviceProvisioningErrors
FROM directory_records
WHERE stream_name = 'groups'
