SELECT created_at::DATE AS payment_date, payment_method, count(*) AS payment_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount,
       count(*) FILTER (lower(status) = 'completed') AS completed_count,
       count(*) FILTER (lower(status) = 'failed') AS failed_count,
       (round(10000 * failed_count / count(*)) / 100)::DECIMAL(5, 2) AS failure_rate_pct,
       coalesce(sum(fee) FILTER (lower(status) = 'completed'), 0)::DECIMAL(25, 2) AS completed_fees,
       median(epoch_us(completed_at - created_at))
           FILTER (lower(status) = 'completed' AND completed_at >= created_at) / 1e6 AS median_settle_seconds
FROM bank_payments
WHERE amount > 0
GROUP BY payment_date, payment_method
