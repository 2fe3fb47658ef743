"""Structured Streaming over landed review batches: exactly-once bronze ingest, first-seen
deduplication, hourly per-title activity (with and without a watermark), and incremental
merges of silver reviews and title KPIs."""
