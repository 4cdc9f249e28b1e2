"""Test helpers: row builders, generated extracts and result comparison."""
