"""Gold layer: business aggregates of live transactions, fully rebuilt or incrementally refreshed."""
