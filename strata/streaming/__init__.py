"""Structured Streaming variants of the sales cleaning, aggregates and delivery ingest."""
