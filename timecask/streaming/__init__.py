"""Structured Streaming jobs: topic ingestion into the stores, running state, enrichment, sinks."""
