-- For each CRM owner, the match of the last of two loads that found one.
-- uses: staff_golden_record
WITH per_load AS (
    SELECT
        hubspot_owner_id AS source_user_id,
        nullif(lower(trim(email, ' ')), '') AS address,
        if(
            _airbyte_extracted_at <= TIMESTAMP '2025-05-01 07:00:00',
            TIMESTAMP '2025-05-01 07:00:00',
            TIMESTAMP '2025-06-30 07:00:00'
        ) AS load_time
    FROM raw_deal_owners
    QUALIFY row_number() OVER (
        PARTITION BY hubspot_owner_id, load_time
        ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC
    ) = 1
)
SELECT 'hubspot' AS source_system, source_user_id, staff_id, ms_graph_id, load_time AS _updated_at
FROM per_load
JOIN staff_golden_record ON email = address
QUALIFY load_time = max(load_time) OVER (PARTITION BY source_user_id)
