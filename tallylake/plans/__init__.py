"""Batch jobs and reports, with one package per subject area.

In each package, the topic modules define DataFrame transformations, `queries.py` runs them on a directory
of extracts, and the `.sql` files provide equivalent plain SQL queries for cross-checking the results.
"""
