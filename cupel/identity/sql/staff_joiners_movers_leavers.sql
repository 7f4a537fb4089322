-- Every account set against every pair of neighbouring listings.
-- uses: cleaned_users
WITH listed AS (
    SELECT *, _source_updated_at::DATE AS listing_date
    FROM cleaned_users
    QUALIFY recency = max(recency) OVER (PARTITION BY ms_graph_id, listing_date)
),
people AS (FROM listed WHERE exclusion IS NULL),
listings AS (
    SELECT listing_date AS day, lag(listing_date) OVER (ORDER BY listing_date) AS day_before
    FROM (SELECT DISTINCT listing_date FROM listed)
    QUALIFY day_before IS NOT NULL
),
fields AS (
    SELECT * FROM (
        SELECT
            listing_date, ms_graph_id, email, display_name, job_title, department, manager_id,
            is_active::VARCHAR AS is_active
        FROM people
    )
    UNPIVOT INCLUDE NULLS (
        cell FOR field IN (email, display_name, job_title, department, is_active, manager_id)
    )
)
SELECT
    day AS listing_date,
    ms_graph_id,
    CASE WHEN was IS NULL THEN 'joined' WHEN stays IS NULL THEN 'left' ELSE field END AS change,
    old_value,
    new_value
FROM (
    SELECT day, ms_graph_id, field, cell AS old_value, true AS was
    FROM fields JOIN listings ON listing_date = day_before
) AS earlier
FULL JOIN (
    SELECT day, ms_graph_id, field, cell AS new_value, true AS stays
    FROM fields JOIN listings ON listing_date = day
) AS later USING (day, ms_graph_id, field)
WHERE if(was AND stays, old_value IS DISTINCT FROM new_value, field = 'email')
