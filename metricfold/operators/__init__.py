"""Aggregations and reports, each a DataFrame-to-DataFrame function."""
