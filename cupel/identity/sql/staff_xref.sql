-- One directory mapping per merged staff row, dated by the load that first stored the row.
-- uses: staff_incremental_merge
SELECT
    md5('microsoft_365||' || ms_graph_id) AS surrogate_key,
    regexp_replace(
        md5('mapping:' || surrogate_key), '(.{8})(.{4})(.{3})(.{3})(.{12}).*', '\1-\2-3\3-8\4-\5'
    ) AS id,
    staff_id,
    'microsoft_365' AS source_system,
    left(ms_graph_id, 500) AS source_user_id,
    _loaded_at,
    _loaded_at AS _updated_at
FROM staff_incremental_merge
