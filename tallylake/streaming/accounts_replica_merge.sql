-- uses: deciding_fields
WITH changed AS (
    SELECT row_key AS account_id,
           max(id) FILTER (field_name = 'user_id') AS user_id,
           max(text) FILTER (field_name = 'full_name') AS full_name,
           max(text) FILTER (field_name = 'email') AS email,
           max(text) FILTER (field_name = 'account_type') AS account_type,
           TRY_CAST(max(number) FILTER (field_name = 'balance') AS DECIMAL(15, 2)) AS balance,
           TRY_CAST(max(number) FILTER (field_name = 'credit_limit') AS DECIMAL(15, 2)) AS credit_limit,
           max(text) FILTER (field_name = 'currency') AS currency,
           max(text) FILTER (field_name = 'status') AS status,
           max(text) FILTER (field_name = 'country') AS country,
           max(instant) FILTER (field_name = 'created_at') AS created_at,
           max(instant) FILTER (field_name = 'updated_at') AS updated_at,
           op AS last_op
    FROM deciding_fields
    WHERE topic = 'bank.public.accounts'
    GROUP BY row_key, op
)
SELECT * FROM changed WHERE last_op <> 'd'
UNION ALL SELECT *, NULL FROM bank_accounts ANTI JOIN changed USING (account_id)
