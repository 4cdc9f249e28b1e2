"""Daily metrics and graph analysis of payments between accounts."""
