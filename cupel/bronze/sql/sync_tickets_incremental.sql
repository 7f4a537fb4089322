-- The fetched tickets updated after all landed ones and after all those of earlier syncs.
-- uses: bronze_tickets, fetched_tickets
WITH fetched AS (
    SELECT *, try_cast(
        regexp_extract(_airbyte_data ->> '$.updated_at', '^\d{4}-\d\d-\d\d([T ][\d:.]+|$)')
        AS TIMESTAMP
    ) AS updated_at
    FROM fetched_tickets
),
landed AS (
    SELECT max(
        try_cast(regexp_extract(updated_at, '^\d{4}-\d\d-\d\d([T ][\d:.]+|$)') AS TIMESTAMP)
    ) AS newest
    FROM bronze_tickets
)
SELECT
    page_id, element_index, ticket_id, updated_at,
    _airbyte_ab_id, _airbyte_data, _airbyte_emitted_at
FROM fetched
WHERE coalesce(updated_at > (SELECT newest FROM landed), updated_at >= TIMESTAMP '2023-01-01')
    AND updated_at > (
        SELECT coalesce(max(earlier.updated_at), '-infinity') FROM fetched AS earlier
        WHERE earlier._airbyte_emitted_at < fetched._airbyte_emitted_at
    )
