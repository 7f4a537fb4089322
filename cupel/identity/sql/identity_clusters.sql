-- Accounts grouped by shared addresses: the least account spreads one link at a time.
-- uses: account_addresses
WITH RECURSIVE held AS (
    SELECT {'system': source_system, 'id': source_user_id} AS account, address
    FROM account_addresses
    UNION
    SELECT {'system': 'microsoft_365', 'id': trim(id, ' ')}, nullif(lower(trim(email, ' ')), '')
    FROM (SELECT id, unnest([mail, userPrincipalName]) AS email FROM raw_users)
),
spread(account, label) AS (
    SELECT DISTINCT account, account FROM held
    UNION
    SELECT held.account, offered.label
    FROM (
        SELECT address, min(label) AS label FROM spread JOIN held USING (account) GROUP BY address
    ) AS offered
    JOIN held USING (address)
),
settled AS (SELECT account, min(label) AS label FROM spread GROUP BY account)
SELECT
    account.system AS source_system,
    account.id AS source_user_id,
    label.system AS cluster_system,
    label.id AS cluster_user_id,
    count(*) OVER (PARTITION BY label) AS cluster_size,
    count(*) FILTER (account.system = 'microsoft_365') OVER (PARTITION BY label)
        AS directory_accounts
FROM settled
