-- uses: typed_changes
SELECT count(*) AS row_count, true AS change_columns_present, count(*) - count(transaction_id) AS null_ids,
       count(*) FILTER (amount < 0) AS negative_amounts, count(*) FILTER (__op = 'd') AS delete_rows,
       count(*) FILTER (created_at IS NOT NULL AND txn_timestamp IS NULL) AS unreadable_times,
       max(txn_timestamp) AS latest_event_at
FROM typed_changes
