-- The accounts that are not in the golden record, and why.
-- uses: latest_accounts, staff_golden_record
SELECT
    account.ms_graph_id,
    user_principal_name,
    coalesce(exclusion, 'duplicate_email') AS reason,
    winner.ms_graph_id AS kept_ms_graph_id
FROM latest_accounts AS account
LEFT JOIN staff_golden_record AS winner ON winner.email = if(exclusion IS NULL, account.email, NULL)
WHERE account.ms_graph_id NOT IN (SELECT ms_graph_id FROM staff_golden_record)
