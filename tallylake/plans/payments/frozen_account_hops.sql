-- uses: transfers
WITH RECURSIVE reached (account_id, hops, nearest_frozen_account) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id FROM bank_accounts WHERE status = 'frozen'
    UNION
    SELECT to_account, min(hops) + 1, min(nearest_frozen_account)
    FROM reached JOIN transfers ON from_account = account_id
    WHERE to_account NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY to_account
)
SELECT * FROM reached
