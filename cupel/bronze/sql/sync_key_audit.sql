-- Per feed and sync, the elements that have no id and the ids that repeat.
-- uses: judged_directory_pages
WITH items AS (
    SELECT stream_name, synced_at, unnest(page -> '$.value[*]') AS item
    FROM judged_directory_pages
    WHERE stream_name IN ('users', 'groups')
    UNION ALL
    SELECT 'tickets', synced_at, unnest(try_cast(body AS JSON) -> '$.tickets[*]')
    FROM (SELECT DISTINCT * FROM ticket_pages)
),
judged AS (
    SELECT
        *,
        coalesce(json_type(item) = 'OBJECT', false) AS is_record,
        item ->> '$.id' AS id,
        count(*) OVER (PARTITION BY stream_name, synced_at, id) AS copies
    FROM items
)
SELECT
    stream_name,
    synced_at,
    count(*) AS elements,
    count(*) FILTER (NOT is_record) AS non_objects,
    count(*) FILTER (is_record AND id IS NULL) AS records_without_id,
    count(DISTINCT id) AS distinct_ids,
    count(DISTINCT id) FILTER (copies > 1) AS repeated_ids
FROM judged
GROUP BY ALL
