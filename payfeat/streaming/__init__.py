"""Structured Streaming ingestion of the payment log."""
