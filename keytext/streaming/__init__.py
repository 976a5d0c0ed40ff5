"""Structured Streaming jobs: word counts, ingest, key phrases, daily terms, key sentences."""
