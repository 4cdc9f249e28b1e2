-- uses: transaction_messages, opened_messages
WITH cycles AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-12 22:00', TIMESTAMP '2025-03-14 18:00', INTERVAL 30 SECONDS))
        AS cycle_at
), seen AS MATERIALIZED (
    SELECT transaction_messages.*, msg_time
    FROM transaction_messages JOIN change_messages USING (msg_partition, msg_offset)
    WHERE topic = 'bank.public.transactions'
), known AS (
    SELECT row_key AS account_id, msg_time AS known_at FROM opened_messages
    WHERE topic = 'bank.public.accounts' AND reason IS NULL AND op <> 'd'
    UNION ALL SELECT account_id, TIMESTAMP '2025-03-13' FROM bank_accounts
), risky AS MATERIALIZED (
    SELECT min(msg_time) AS risky_at, min(greatest(msg_time, known_at)) FILTER (known_at IS NOT NULL) AS ready_at
    FROM seen LEFT JOIN known USING (account_id)
    WHERE __op <> 'd' AND (exact_score >= 0.85 OR exact_amount >= 5000 AND exact_score >= 0.6 OR status = 'flagged')
    GROUP BY transaction_id
), versions AS (
    SELECT *, min(msg_time) OVER (
        PARTITION BY transaction_id ORDER BY __source_ts_ms, msg_offset, msg_partition
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS outranked_at
    FROM seen
), counted AS (
    SELECT cycle_at, count(*) FILTER (txn_timestamp > cycle_at - INTERVAL 60 SECONDS) AS recent,
           10 * count(*) FILTER (exact_score IS NULL) > count(*) AS too_many_unscored
    FROM cycles JOIN versions
        ON msg_time <= cycle_at AND cycle_at < least(txn_timestamp + INTERVAL 5 MINUTES, outranked_at)
    WHERE __op <> 'd' AND txn_timestamp IS NOT NULL
    GROUP BY cycle_at
), so_far AS (
    SELECT cycle_at, count(risky_at) AS ever_risky, count(*) FILTER (ready_at <= cycle_at) AS alerted
    FROM cycles LEFT JOIN risky ON risky_at <= cycle_at
    GROUP BY cycle_at
)
SELECT cycle_at, alerted - lag(alerted, 1, 0) OVER (ORDER BY cycle_at) AS new_alerts,
       ever_risky - alerted AS waiting_count, coalesce(recent, 0) = 0 AS no_data_alarm,
       coalesce(too_many_unscored, false) AS null_rate_alarm
FROM so_far LEFT JOIN counted USING (cycle_at)
