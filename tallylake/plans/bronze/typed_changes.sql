-- Every bronze row with its numbers as decimals and its time, if readable, in UTC.
SELECT *,
       transaction_id IS NOT NULL AND __source_ts_ms IS NOT NULL
           AND coalesce(__op IN ('c', 'r', 'u', 'd'), false) AS is_valid,
       TRY_CAST(amount::VARCHAR AS DECIMAL(15, 2)) AS exact_amount,
       TRY_CAST(risk_score::VARCHAR AS DECIMAL(4, 3)) AS exact_score,
       make_timestamp(epoch_us(TRY_CAST(regexp_extract(
           created_at, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$'
       ) AS TIMESTAMPTZ))) AS txn_timestamp
FROM txn_changes
