"""Column expressions: series identity, event time and window bounds, JSON."""
