"""Silver layer: typed and enriched transactions, stored as current state, change log and version history."""
