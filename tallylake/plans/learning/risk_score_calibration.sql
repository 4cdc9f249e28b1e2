-- The isotonic fit at a point is the greatest, over starts at or before it, of the least mean from that
-- start to any end at or after it.
-- uses: valid_transactions
WITH counts AS (
    SELECT risk_score, count(*) AS txn_count, count(*) FILTER (is_confirmed) AS confirmed_count
    FROM valid_transactions
    WHERE risk_score BETWEEN 0 AND 1
    GROUP BY risk_score
), spans AS (
    SELECT s.risk_score AS start, e.*, sum(e.confirmed_count) OVER span / sum(e.txn_count) OVER span AS mean
    FROM counts s JOIN counts e ON s.risk_score <= e.risk_score
    WINDOW span AS (PARTITION BY s.risk_score ORDER BY e.risk_score)
), least_means AS (
    SELECT *, min(mean) OVER (PARTITION BY start ORDER BY risk_score DESC) AS least_mean FROM spans
)
SELECT risk_score, txn_count, confirmed_count, max(least_mean) AS flag_probability FROM least_means GROUP BY ALL
