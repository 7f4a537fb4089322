-- Each directory page once, with its JSON and whether that holds an array of records.
SELECT DISTINCT
    page_id,
    stream_name,
    synced_at,
    skip_token,
    try_cast(body AS JSON) AS page,
    coalesce(json_type(page, '$.value') = 'ARRAY', false) AS is_good
FROM directory_pages
