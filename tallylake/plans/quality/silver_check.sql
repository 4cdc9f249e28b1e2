-- uses: silver_change_stream, silver_backfill
WITH rows AS (
    SELECT *, count(*) OVER (PARTITION BY layer, transaction_id) AS copies
    FROM (SELECT 'changes' AS layer, * FROM silver_change_stream
          UNION ALL BY NAME SELECT 'current' AS layer, * FROM silver_backfill)
)
SELECT layer, count(copies) AS row_count, count(DISTINCT transaction_id) FILTER (copies > 1) AS duplicate_ids,
       count(*) FILTER (__op = 'd') AS delete_rows, count(copies) - count(risk_score) AS null_scores,
       count(copies) - count(txn_timestamp) AS null_times, max(txn_timestamp) AS latest_txn_at
FROM (VALUES ('changes'), ('current')) layers (layer) LEFT JOIN rows USING (layer)
GROUP BY layer
