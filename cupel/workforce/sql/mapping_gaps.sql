-- The accounts on records that map to nobody.
-- uses: role_holders, current_addresses
SELECT
    source_system,
    user_role,
    source_user_id,
    CASE
        WHEN current_addresses.source_user_id IS NULL THEN 'unknown_account'
        WHEN address IS NULL THEN 'no_email'
        ELSE 'no_staff_match'
    END AS reason,
    count(*) AS record_count
FROM role_holders
LEFT JOIN current_addresses USING (source_system, source_user_id)
WHERE ms_graph_id IS NULL
GROUP BY ALL
