"""Structured Streaming jobs: continuous landing-file ingestion and a live sales summary."""
