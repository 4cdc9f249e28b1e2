-- uses: deciding_fields
WITH changed AS (
    SELECT row_key AS payment_id,
           max(id) FILTER (field_name = 'from_account') AS from_account,
           max(id) FILTER (field_name = 'to_account') AS to_account,
           TRY_CAST(max(number) FILTER (field_name = 'amount') AS DECIMAL(15, 2)) AS amount,
           max(text) FILTER (field_name = 'payment_method') AS payment_method,
           max(text) FILTER (field_name = 'status') AS status,
           TRY_CAST(max(number) FILTER (field_name = 'fee') AS DECIMAL(10, 2)) AS fee,
           max(text) FILTER (field_name = 'reference_id') AS reference_id,
           max(instant) FILTER (field_name = 'created_at') AS created_at,
           max(instant) FILTER (field_name = 'completed_at') AS completed_at,
           op AS last_op
    FROM deciding_fields
    WHERE topic = 'bank.public.payments'
    GROUP BY row_key, op
)
SELECT * FROM changed WHERE last_op <> 'd'
UNION ALL SELECT *, NULL FROM bank_payments ANTI JOIN changed USING (payment_id)
