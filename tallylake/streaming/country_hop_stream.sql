WITH located AS (
    SELECT transaction_id, account_id, created_at, coalesce(location_country, 'USA') AS country
    FROM bank_transactions
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at, account_id, country) = 1
)
SELECT *, lag(transaction_id) OVER in_order AS previous_transaction_id,
       lag(country) OVER in_order AS previous_country,
       epoch_us(created_at - lag(created_at) OVER in_order) / 1e6 AS gap_seconds
FROM located
WINDOW in_order AS (PARTITION BY account_id ORDER BY created_at, transaction_id)
QUALIFY previous_country <> country AND gap_seconds <= 3600
