"""Structured Streaming jobs: live aggregates, the latest-comments feed, ingest and labelling."""
