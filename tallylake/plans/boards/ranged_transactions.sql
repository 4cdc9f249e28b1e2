-- Every transaction once for each dashboard range that it falls in.
SELECT *, unnest(list_distinct([
           'all_time',
           if(created_at >= TIMESTAMP '2025-03-14 17:00:00', 'last_hour', NULL),
           if(created_at >= TIMESTAMP '2025-03-14 17:30:00', 'last_30_minutes', NULL)])) AS time_range
FROM bank_transactions
WHERE created_at <= TIMESTAMP '2025-03-14 18:00:00'
