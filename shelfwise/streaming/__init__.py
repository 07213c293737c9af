"""Incremental (Structured Streaming) versions of ingestion and counting jobs."""
