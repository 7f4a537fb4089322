-- The last fetched version of each ticket.
-- uses: typed_ticket_versions
SELECT * EXCLUDE (_airbyte_ab_id, recency), TIMESTAMP '2025-06-30 07:00:00' AS _silver_loaded_at
FROM typed_ticket_versions
QUALIFY recency = max(recency) OVER (PARTITION BY ticket_id)
