"""Structured Streaming jobs: ingest from the topic into the lake and continuously updated reports."""
