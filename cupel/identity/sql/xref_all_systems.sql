-- Each person's directory id, and every account that has their email.
-- uses: staff_golden_record, current_addresses
SELECT
    source_system,
    source_user_id,
    md5(source_system || '||' || source_user_id) AS surrogate_key,
    staff_id,
    ms_graph_id
FROM (
    FROM current_addresses
    UNION ALL
    SELECT 'microsoft_365', ms_graph_id, email FROM staff_golden_record
)
JOIN staff_golden_record ON email = address
