"""Data quality: declarative tests for sources and marts, and health checks for bronze and silver."""
