-- The latest raw row of each deal.
SELECT * FROM raw_deals
QUALIFY row_number() OVER (
    PARTITION BY deal_id ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC
) = 1
