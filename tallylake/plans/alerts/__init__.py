"""Alerting: high-risk transactions, data quality alarms and rule performance."""
