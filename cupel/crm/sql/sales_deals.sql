-- Each deal with its owner's details.
-- uses: silver_deals, dim_staff
SELECT
    deal_id, deal_name, amount, stage, close_date,
    deal_owner_name: display_name,
    deal_owner_email: email,
    deal_owner_department: department,
    deal_owner_is_active: is_active
FROM silver_deals
LEFT JOIN dim_staff ON ms_graph_id = owner_ms_graph_id
