"""Panels for the fraud and health dashboards."""
