-- Every window of every item, looked up among each document's runs of as many words.
WITH worded AS (
    SELECT
        *,
        regexp_extract_all(
            translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE doc_id IS NULL),
runs AS (
    SELECT
        doc_id,
        item_id,
        size,
        unnest(range(len(words) - size + 1)) AS place,
        unnest([words[n + 1 : n + size] FOR n IN range(len(words) - size + 1)]) AS run
    FROM worded, sizes
    WHERE size > 0 AND (doc_id IS NOT NULL OR size = least(len(words), 13))
),
hits AS (
    SELECT
        own.doc_id,
        item.item_id::VARCHAR AS item,
        unnest(range(own.place, own.place + own.size)) AS word
    FROM runs AS own
    JOIN runs AS item ON own.run = item.run AND own.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
