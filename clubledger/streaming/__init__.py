"""Structured Streaming jobs: queue ingestion, running counts, minute windows, log consumers, page audits."""
