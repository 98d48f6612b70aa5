"""Structured Streaming jobs: continuous address ingest and a running blank profile."""
