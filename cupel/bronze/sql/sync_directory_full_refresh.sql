-- The records of each feed's newest complete sync.
-- uses: directory_records, sync_completeness
SELECT
    stream_name,
    page_id,
    element_index,
    item ->> '$.id' AS id,
    item ->> '$.displayName' AS displayName,
    item ->> '$.mail' AS mail,
    item ->> '$.createdDateTime' AS createdDateTime,
    _airbyte_extracted_at
FROM directory_records AS records
WHERE _airbyte_extracted_at = (
    SELECT max(synced_at) FROM sync_completeness AS syncs
    WHERE is_complete AND syncs.stream_name = records.stream_name
)
