-- uses: ranged_transactions
WITH labelled AS (
    SELECT time_range, unnest(['type', 'device', 'geography']) AS panel,
           unnest([txn_type, coalesce(device_type, 'unknown'), if(is_international, 'International', 'Domestic')])
               AS label
    FROM ranged_transactions
    WHERE time_range IN ('last_30_minutes', 'all_time')
)
SELECT *, count(*) AS txn_count FROM labelled GROUP BY ALL
