-- uses: alerting_transactions
SELECT DISTINCT *, '[ALERT] TXN#' || transaction_id || ' | risk=' || risk_score AS alert_text
FROM alerting_transactions
