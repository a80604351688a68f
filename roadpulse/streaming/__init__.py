"""Structured Streaming jobs: continuous ingest, current state and history upkeep."""
