-- The contacts after a first load and a merge of the rows extracted after it.
-- uses: contact_versions
WITH first_load AS (
    SELECT *, TIMESTAMP '2025-05-01 07:00:00' AS _dbt_loaded_at
    FROM contact_versions
    WHERE _airbyte_loaded_at <= TIMESTAMP '2025-05-01 07:00:00'
),
second_load AS (
    SELECT *, TIMESTAMP '2025-06-30 07:00:00' AS _dbt_loaded_at
    FROM contact_versions
    WHERE _airbyte_extracted_at > (SELECT ifnull(max(_dbt_loaded_at), 'epoch') FROM first_load)
)
SELECT * EXCLUDE (_airbyte_extracted_at, _airbyte_loaded_at, recency)
FROM (FROM first_load UNION ALL FROM second_load)
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY _dbt_loaded_at DESC, recency DESC) = 1
