SELECT count(*) FILTER (created_at > TIMESTAMP '2025-03-14 17:59:00') AS events_last_60s,
       coalesce(round(epoch_us(TIMESTAMP '2025-03-14 18:00:00' - max(created_at)) / 1e6), 0)::BIGINT
           AS lag_seconds,
       (SELECT count(*) FROM bank_accounts WHERE status = 'active') AS active_accounts,
       (SELECT count(*) FROM bank_accounts WHERE status = 'frozen') AS frozen_accounts
FROM bank_transactions
