-- Every object in the tickets array of a page, once per page.
SELECT
    page_id,
    (place - 1)::INTEGER AS element_index,
    item ->> '$.id' AS ticket_id,
    regexp_replace(
        printf('8%015x%08x', page_id, place - 1) || md5('tickets'),
        '(.{8})(.{4})(.{3})(.{3})(.{12}).*', '\1-\2-8\3-8\4-\5'
    ) AS _airbyte_ab_id,
    item::VARCHAR AS _airbyte_data,
    synced_at AS _airbyte_emitted_at
FROM
    (SELECT DISTINCT page_id, synced_at, try_cast(body AS JSON) AS page FROM ticket_pages),
    unnest(page -> '$.tickets[*]') WITH ORDINALITY AS elements(item, place)
WHERE json_type(item) = 'OBJECT'
