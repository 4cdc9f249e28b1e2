-- uses: earlier_latest_changes, silver_backfill
WITH old AS (SELECT * FROM earlier_latest_changes WHERE __op <> 'd' AND txn_timestamp IS NOT NULL)
SELECT transaction_id,
       CASE WHEN old.__op IS NULL THEN 'inserted'
            WHEN new.__op IS NULL THEN 'deleted'
            WHEN old.__source_ts_ms = new.__source_ts_ms THEN 'unchanged'
            ELSE 'updated' END AS merge_action,
       old.status AS old_status,
       new.__source_ts_ms, new.account_id, new.status, new.amount, new.risk_score, new.txn_date
FROM old FULL JOIN silver_backfill new USING (transaction_id)
