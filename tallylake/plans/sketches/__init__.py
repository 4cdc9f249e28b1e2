"""Approximate aggregations using mergeable sketches, whose shuffle size does not grow with the data."""
