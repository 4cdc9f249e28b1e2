"""Storage layer: Parquet logs and tables on the shared file system, and scratch space."""
