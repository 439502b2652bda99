"""Readers and writers: stored tables, CSV files, API requests and fetches,
message sinks and sources, and the stored warehouse."""
