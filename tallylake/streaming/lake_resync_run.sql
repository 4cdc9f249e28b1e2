-- uses: caught_up_latest
WITH held AS (
    SELECT transaction_id, account_id, txn_type, exact_amount AS amount, merchant, merchant_category, category,
           status, exact_score AS risk_score, ip_address, device_type, location_city, location_country,
           is_international, txn_timestamp AS created_at
    FROM caught_up_latest WHERE __op <> 'd'
), exported AS (
    SELECT DISTINCT * EXCLUDE (device_fingerprint, txn_channel) FROM bank_transactions
    WHERE transaction_id IS NOT NULL
), differing AS (
    (SELECT transaction_id FROM held UNION SELECT transaction_id FROM exported)
    EXCEPT SELECT transaction_id FROM (FROM held INTERSECT FROM exported)
    EXCEPT SELECT transaction_id FROM caught_up_latest WHERE __source_ts_ms >= epoch_ms(TIMESTAMP '2025-03-14 18:00')
), repairs AS (
    SELECT transaction_id,
           CASE WHEN count(exported.transaction_id) = 0 THEN 'delete' WHEN count(*) > 1 THEN 'conflict'
                WHEN count(held.transaction_id) = 0 THEN 'insert' ELSE 'update' END AS repair
    FROM differing LEFT JOIN held USING (transaction_id) LEFT JOIN exported USING (transaction_id)
    GROUP BY transaction_id
)
SELECT repairs.transaction_id, repair, account_id, status, amount, risk_score, created_at
FROM repairs LEFT JOIN (SELECT *, true AS is_held FROM held UNION ALL SELECT *, false FROM exported) AS sides
    ON sides.transaction_id = repairs.transaction_id AND is_held = (repair = 'conflict')
