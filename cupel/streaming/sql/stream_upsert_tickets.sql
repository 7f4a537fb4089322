-- The stream ends with the tickets of a full load.
-- uses: silver_tickets
SELECT * EXCLUDE _silver_loaded_at FROM silver_tickets
