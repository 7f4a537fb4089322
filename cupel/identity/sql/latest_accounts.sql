-- The latest version of each directory account.
-- uses: cleaned_users
SELECT * FROM cleaned_users QUALIFY recency = max(recency) OVER (PARTITION BY ms_graph_id)
