"""Structured Streaming jobs: live downsampling, ingest, stats upsert."""
