"""Analytical models: staging views, mart tables and the jobs that build and test them."""
