-- Each account's status from each moment at which its extract or a change tells it.
-- uses: image_fields
WITH records AS (
    SELECT account_id, status AS account_status, updated_at AS status_as_of, NULL AS msg_offset,
           NULL AS msg_partition
    FROM bank_accounts
    WHERE updated_at IS NOT NULL
    UNION ALL
    SELECT row_key, if(op = 'd', 'deleted', max(text) FILTER (field_name = 'status')),
           make_timestamp(source_ts_ms * 1000), msg_offset, msg_partition
    FROM image_fields
    WHERE topic = 'bank.public.accounts'
    GROUP BY row_key, op, source_ts_ms, msg_offset, msg_partition
)
SELECT * FROM records
QUALIFY row_number() OVER (
    PARTITION BY account_id, status_as_of ORDER BY msg_offset DESC NULLS LAST, msg_partition DESC) = 1
