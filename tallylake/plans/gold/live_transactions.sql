-- The current transactions that have a positive amount.
-- uses: silver_backfill
SELECT *, date_trunc('minute', txn_timestamp) AS minute_window FROM silver_backfill WHERE amount > 0
