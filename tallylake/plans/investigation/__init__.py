"""Investigation leads and features for fraud analysts."""
