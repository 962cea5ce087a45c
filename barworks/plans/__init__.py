"""Multi-step jobs that write tables: the bar store, ingest runs and the analysis table."""
