-- The ten largest categories.
-- uses: silver_tickets
SELECT
    category,
    count(*) AS ticket_count,
    row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS row_no
FROM silver_tickets
WHERE category IS NOT NULL
GROUP BY category
QUALIFY row_no <= 10
