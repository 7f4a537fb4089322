-- The people among the directory rows extracted by the time of the first load.
-- uses: cleaned_users
SELECT *, TIMESTAMP '2025-05-01 07:00:00' AS load_time
FROM (
    SELECT * FROM cleaned_users
    WHERE _source_updated_at <= TIMESTAMP '2025-05-01 07:00:00'
    QUALIFY recency = max(recency) OVER (PARTITION BY ms_graph_id)
)
WHERE exclusion IS NULL
QUALIFY recency = max(recency) OVER (PARTITION BY email)
