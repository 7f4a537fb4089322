-- Each account with the address that it has now.
-- uses: account_addresses
SELECT source_system, source_user_id, address
FROM account_addresses
QUALIFY recency = max(recency) OVER (PARTITION BY source_system, source_user_id)
