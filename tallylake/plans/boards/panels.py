"""SQL queries for the fraud and health dashboard panels, run against the published tables.

`{transactions}` and `{accounts}` are table placeholders, and `:start` and `:end` are the time range parameters.
The joins use sort-merge hints because, after column pruning, Spark can mistake a very large accounts table
for one small enough to broadcast.
"""

_IN_RANGE_SQL = "txn_date BETWEEN date(:start) AND date(:end) AND created_at BETWEEN :start AND :end"
_MINUTE_SQL = "created_at - make_dt_interval(0, 0, 0, extract(SECOND FROM created_at))"
_FLAGGED_COUNT_SQL = "count_if(status = 'flagged')"
_MEAN_SCORE_SQL = "CAST(avg(CAST(risk_score AS decimal(20, 12))) AS decimal(4, 3))"

PANEL_QUERIES = {
    "fraud_totals": f"""
        SELECT count(*) AS total_transactions, {_FLAGGED_COUNT_SQL} AS flagged_transactions,
               CASE WHEN {_FLAGGED_COUNT_SQL} >= :red_from THEN 'red' WHEN {_FLAGGED_COUNT_SQL} >= :orange_from THEN 'orange'
                    ELSE 'green' END AS flagged_band,
               CAST(coalesce(100.0 * {_FLAGGED_COUNT_SQL} / nullif(count(*), 0), 0) AS decimal(5, 2)) AS fraud_rate_pct,
               coalesce({_MEAN_SCORE_SQL}, 0.000) AS avg_risk_score
        FROM {{transactions}} WHERE {_IN_RANGE_SQL}""",
    "fraud_minute_series": f"""
        SELECT {_MINUTE_SQL} AS minute_start, count(*) AS total_transactions, {_FLAGGED_COUNT_SQL} AS flagged_transactions,
               {_MEAN_SCORE_SQL} AS avg_risk_score
        FROM {{transactions}} WHERE {_IN_RANGE_SQL} GROUP BY ALL ORDER BY minute_start""",
    "fraud_high_risk_list": f"""
        SELECT /*+ MERGE(holders) */ transaction_id, account_id, full_name, txn_type, amount, merchant, status,
               risk_score, location_city, is_international, device_type, created_at
        FROM (
            SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY risk_score DESC, transaction_id) AS place
            FROM {{transactions}} WHERE {_IN_RANGE_SQL} AND risk_score >= :high_score
        ) JOIN (SELECT account_id, full_name FROM {{accounts}}) AS holders USING (account_id)
        WHERE place <= 50 ORDER BY risk_score DESC, transaction_id LIMIT 50""",
    "health_totals": """
        SELECT count_if(created_at > :end - INTERVAL 60 SECONDS) AS events_last_60s,
               coalesce(bigint(round(CAST(:end - max(created_at) AS decimal(18, 6)))), 0) AS lag_seconds,
               (SELECT count_if(status = 'active') FROM {accounts}) AS active_accounts,
               (SELECT count_if(status = 'frozen') FROM {accounts}) AS frozen_accounts
        FROM {transactions}""",
    "health_minute_series": f"""
        SELECT {_MINUTE_SQL} AS minute_start, count(*) AS txn_count, count_if(status = 'completed') AS completed,
               count_if(status = 'pending') AS pending, count_if(status = 'failed') AS failed, {_FLAGGED_COUNT_SQL} AS flagged,
               sum(amount) FILTER (WHERE status = 'completed') AS completed_volume
        FROM {{transactions}} WHERE {_IN_RANGE_SQL} GROUP BY ALL ORDER BY minute_start""",
    "health_breakdowns": f"""
        SELECT panel, label, count(*) AS txn_count
        FROM (SELECT stack(3, 'type', txn_type, 'device', coalesce(device_type, 'unknown'),
                           'geography', IF(is_international, 'International', 'Domestic')) AS (panel, label)
              FROM {{transactions}} WHERE {_IN_RANGE_SQL})
        GROUP BY ALL""",
    "health_top_accounts": f"""
        SELECT /*+ MERGE(activity) */ account_id, full_name, account_type, status, total_txns, avg_risk_score,
               flagged_txns, total_volume
        FROM {{accounts}} JOIN (
            SELECT account_id, count(*) AS total_txns, {_MEAN_SCORE_SQL} AS avg_risk_score, {_FLAGGED_COUNT_SQL} AS flagged_txns,
                   sum(amount) AS total_volume
            FROM {{transactions}} WHERE {_IN_RANGE_SQL} GROUP BY account_id
        ) AS activity USING (account_id)
        ORDER BY avg_risk_score DESC NULLS LAST, account_id LIMIT 10""",
}
