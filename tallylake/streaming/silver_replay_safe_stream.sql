-- uses: silver_backfill
SELECT transaction_id, __source_ts_ms, account_id, status, amount, risk_score, risk_tier, txn_timestamp
FROM silver_backfill
