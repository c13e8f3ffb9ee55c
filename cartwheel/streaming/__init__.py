"""Incremental ingestion of the event log and continuously maintained aggregates (Structured Streaming)."""
