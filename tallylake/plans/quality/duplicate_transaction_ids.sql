WITH spread AS (
    SELECT transaction_id AS id, count(*) AS row_count, count(DISTINCT t) AS version_count,
           count(DISTINCT [COLUMNS(*)])
    FROM bank_transactions t
    GROUP BY id
    HAVING count(t.transaction_id) > 1
), names AS (
    SELECT id, row_count, version_count, unnest([*COLUMNS(* EXCLUDE (id, row_count, version_count))]) AS variety,
           unnest(range(17)) AS place,
           unnest(['transaction_id', 'account_id', 'txn_type', 'amount', 'merchant', 'merchant_category',
                   'category', 'status', 'risk_score', 'ip_address', 'device_type', 'location_city',
                   'location_country', 'is_international', 'created_at', 'device_fingerprint', 'txn_channel'])
               AS name
    FROM spread
)
SELECT id AS transaction_id, row_count, version_count,
       coalesce(string_agg(name, ',' ORDER BY place) FILTER (variety > 1), '') AS differing_columns
FROM names
GROUP BY ALL
