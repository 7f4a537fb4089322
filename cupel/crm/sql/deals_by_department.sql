-- Deals per owner department, closing month and stage.
-- uses: sales_deals
SELECT
    deal_owner_department,
    date_trunc('month', close_date)::DATE AS close_month,
    stage,
    count(*) AS deal_count,
    count(DISTINCT deal_owner_email) AS owner_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM sales_deals
GROUP BY ALL
