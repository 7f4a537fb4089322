-- Per directory sync, its pages and the announced pages that never came.
-- uses: judged_directory_pages
WITH linked AS (
    SELECT *, regexp_extract(page ->> '$."@odata.nextLink"', '\$skiptoken=([^&]*)', 1) AS next_token
    FROM judged_directory_pages
),
checked AS (
    SELECT *, is_good AND next_token <> '' AND NOT EXISTS (
        SELECT 1 FROM judged_directory_pages AS other
        WHERE other.is_good AND other.skip_token = linked.next_token
            AND other.stream_name = linked.stream_name AND other.synced_at = linked.synced_at
    ) AS dangles
    FROM linked
)
SELECT
    stream_name,
    synced_at,
    count(*) FILTER (is_good) AS good_pages,
    count(*) FILTER (NOT is_good) AS bad_pages,
    coalesce(sum(json_array_length(page, '$.value')) FILTER (is_good), 0)::BIGINT AS elements,
    count(DISTINCT next_token) FILTER (dangles) AS missing_pages,
    missing_pages = 0 AND bool_or(is_good AND skip_token IS NULL) AS is_complete
FROM checked
GROUP BY stream_name, synced_at
