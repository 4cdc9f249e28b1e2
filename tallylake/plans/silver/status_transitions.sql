-- uses: distinct_changes
WITH states AS (
    SELECT transaction_id, __source_ts_ms,
           if(__op = 'd', 'deleted', coalesce(lower(status), 'unknown')) AS state
    FROM distinct_changes
), runs AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY transaction_id ORDER BY __source_ts_ms)
), moves AS (
    SELECT transaction_id, state AS from_state, lead(state) OVER in_order AS to_state,
           lead(__source_ts_ms) OVER in_order - __source_ts_ms AS duration
    FROM runs
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY __source_ts_ms)
)
SELECT from_state, to_state, count(*) AS transition_count,
       count(DISTINCT transaction_id) AS transaction_count, avg(duration) AS avg_ms, max(duration) AS max_ms
FROM moves
WHERE to_state IS NOT NULL
GROUP BY ALL
