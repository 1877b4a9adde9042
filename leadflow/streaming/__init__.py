"""Structured Streaming jobs: call ingest, running counts, latest lead state, lead CDC merge."""
