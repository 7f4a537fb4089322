-- The tickets after a first load and a merge of the versions updated since the day of its newest.
-- uses: typed_ticket_versions
WITH first_load AS (
    SELECT *, TIMESTAMP '2025-05-01 07:00:00' AS _silver_loaded_at
    FROM typed_ticket_versions
    WHERE _airbyte_emitted_at <= TIMESTAMP '2025-05-01 07:00:00'
    QUALIFY recency = max(recency) OVER (PARTITION BY ticket_id)
),
second_load AS (
    SELECT *, TIMESTAMP '2025-06-30 07:00:00' AS _silver_loaded_at
    FROM typed_ticket_versions
    WHERE updated_at >= (SELECT ifnull(max(updated_at), 'epoch')::DATE FROM first_load)
    QUALIFY recency = max(recency) OVER (PARTITION BY ticket_id)
)
SELECT * EXCLUDE (_airbyte_ab_id, recency)
FROM (FROM first_load UNION ALL FROM second_load)
QUALIFY _silver_loaded_at = max(_silver_loaded_at) OVER (PARTITION BY ticket_id)
