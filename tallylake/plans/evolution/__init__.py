"""Schema evolution: detect schema drift, and read and backfill added columns."""
