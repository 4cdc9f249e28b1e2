-- uses: transfers
WITH RECURSIVE shares AS (
    SELECT from_account, to_account, sum(amount) / sum(sum(amount)) OVER (PARTITION BY from_account) AS share
    FROM transfers
    GROUP BY from_account, to_account
), counted AS (
    SELECT account_id, count(flag_id) AS flag_count
    FROM (SELECT from_account AS account_id FROM transfers UNION SELECT to_account FROM transfers)
    LEFT JOIN fraud_flags USING (account_id)
    GROUP BY account_id
), seeds AS (
    SELECT *, coalesce(flag_count / nullif(sum(flag_count) OVER (), 0), 1 / count(*) OVER ()) AS seed
    FROM counted
), scores (pass, account_id, score) AS (
    SELECT 0, account_id, seed FROM seeds
    UNION ALL (
        WITH handed AS (
            SELECT to_account, sum(score * coalesce(share, 1)) AS amount
            FROM scores LEFT JOIN shares ON from_account = account_id
            GROUP BY to_account
        )
        SELECT pass + 1, account_id, 0.15 * seed + 0.85 * (
                   coalesce(amount, 0) + seed * coalesce((SELECT amount FROM handed WHERE to_account IS NULL), 0))
        FROM scores JOIN seeds USING (account_id) LEFT JOIN handed ON to_account = account_id
        WHERE pass < 10
    )
)
SELECT account_id, flag_count, score AS propagated_risk FROM scores JOIN seeds USING (account_id) WHERE pass = 10
