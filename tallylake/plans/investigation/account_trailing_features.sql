-- uses: counted_transactions
SELECT transaction_id, account_id, created_at, amount,
       count(*) OVER last_hour AS count_1h, count(*) OVER last_week AS count_7d,
       coalesce(sum(amount) OVER last_week, 0)::DECIMAL(25, 2) AS amount_7d,
       epoch_us(created_at - max(created_at) OVER all_before) / 1e6 AS seconds_since_previous,
       count_7d >= 5 AND amount * count_7d > 5 * amount_7d AS is_spike
FROM counted_transactions
WINDOW in_order AS (PARTITION BY account_id ORDER BY created_at),
       last_hour AS (in_order RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       last_week AS (in_order RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       all_before AS (in_order RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
