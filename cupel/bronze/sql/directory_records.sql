-- The members and groups that have an id, among the elements of good directory pages.
-- uses: judged_directory_pages
SELECT
    stream_name,
    page_id,
    (place - 1)::INTEGER AS element_index,
    regexp_replace(
        printf('8%015x%08x', page_id, place - 1) || md5(stream_name),
        '(.{8})(.{4})(.{3})(.{3})(.{12}).*', '\1-\2-8\3-8\4-\5'
    ) AS _airbyte_raw_id,
    synced_at AS _airbyte_extracted_at,
    item
FROM judged_directory_pages, unnest(page -> '$.value[*]') WITH ORDINALITY AS elements(item, place)
WHERE is_good
    AND (item ->> '$.id') IS NOT NULL
    AND (stream_name = 'groups' OR (stream_name = 'users' AND (item ->> '$.userType') = 'Member'))
