"""Structured Streaming jobs.

Most jobs must produce exact results for arbitrarily late data, which rules out watermarks. They keep
state in lake tables, merge each micro-batch into those tables, and update only the affected results.
Every write is idempotent, so restarts and redeliveries cause no data loss or duplicates.
"""
