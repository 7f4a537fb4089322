-- The stream ends with the gold deals of a full load.
-- uses: sales_deals
SELECT * FROM sales_deals
