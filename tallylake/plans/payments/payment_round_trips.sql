-- uses: transfers
SELECT a.payment_id AS first_payment_id, b.payment_id AS second_payment_id, c.payment_id AS third_payment_id,
       a.from_account AS account_a, b.from_account AS account_b, c.from_account AS account_c,
       a.created_at AS started_at, c.created_at AS ended_at,
       least(a.amount, b.amount, c.amount) AS returned_amount
FROM transfers a
JOIN transfers b ON b.from_account = a.to_account AND b.created_at > a.created_at
JOIN transfers c ON c.from_account = b.to_account AND c.created_at > b.created_at
WHERE c.to_account = a.from_account AND c.created_at <= a.created_at + INTERVAL 24 HOURS
