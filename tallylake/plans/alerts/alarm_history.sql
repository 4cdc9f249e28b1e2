WITH polls AS (
    SELECT poll, count(*) FILTER (created_at > poll - INTERVAL 60 SECONDS) = 0 AS no_data,
           (count(created_at) - count(risk_score)) * 10 > count(created_at) AS null_rate
    FROM generate_series(
             TIMESTAMP '2025-03-01 00:00:30', TIMESTAMP '2025-03-14 18:00:00', INTERVAL 30 SECONDS) clock (poll)
    LEFT JOIN bank_transactions ON created_at <= poll AND created_at > poll - INTERVAL 5 MINUTES
    GROUP BY poll
), raised AS (
    SELECT 'no_data' AS alarm, poll FROM polls WHERE no_data
    UNION ALL SELECT 'null_rate', poll FROM polls WHERE null_rate
), numbered AS (
    SELECT *, epoch(poll) - 30 * row_number() OVER (PARTITION BY alarm ORDER BY poll) AS incident FROM raised
)
SELECT alarm, min(poll) AS first_poll, max(poll) AS last_poll, count(*) AS poll_count
FROM numbered
GROUP BY alarm, incident
