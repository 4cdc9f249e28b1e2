-- uses: valid_transactions
WITH banded AS (
    SELECT created_at::DATE AS day,
           if(risk_score BETWEEN 0 AND 1, least(floor(risk_score * 10), 9), NULL) AS band
    FROM valid_transactions
), compared AS (
    SELECT txn_date, count(*) FILTER (day = txn_date) AS own, count(*) FILTER (day < txn_date) AS earlier
    FROM (SELECT DISTINCT day AS txn_date FROM banded) JOIN banded ON day BETWEEN txn_date - 7 AND txn_date
    GROUP BY txn_date, band
), shares AS (
    SELECT *, (own + 0.5) / sum(own + 0.5) OVER (PARTITION BY txn_date) AS p,
           (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY txn_date) AS q
    FROM compared
)
SELECT txn_date, sum(own)::BIGINT AS txn_count, sum(earlier)::BIGINT AS baseline_count,
       if(sum(earlier) > 0, sum((p - q) * ln(p / q)), NULL) AS stability_index,
       CASE WHEN stability_index < 0.1 THEN 'pass' WHEN stability_index < 0.25 THEN 'warn'
            WHEN stability_index IS NOT NULL THEN 'error' END AS drift
FROM shares
GROUP BY txn_date
