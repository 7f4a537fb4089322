-- The latest raw row of each issue.
SELECT * FROM raw_issues
QUALIFY row_number() OVER (
    PARTITION BY issue_id ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC
) = 1
