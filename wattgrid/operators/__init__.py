"""DataFrame-in, DataFrame-out transformations: ingest of API responses,
cleaning, analytics, warehouse tables, status and dashboard tables,
messages, and global ordering helpers."""
