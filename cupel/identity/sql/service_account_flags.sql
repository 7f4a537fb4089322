-- Whether a golden record has no personal name at all.
-- uses: staff_golden_record
SELECT
    ms_graph_id, email, display_name, is_active,
    coalesce(first_name, last_name) IS NULL AS is_service_account
FROM staff_golden_record
