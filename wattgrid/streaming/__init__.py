"""Structured Streaming jobs over message sources: log ingest with
quarantine, latest-status state, deduplication with hourly totals, key
counts and dashboard snapshots."""
