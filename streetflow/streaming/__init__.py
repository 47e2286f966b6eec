"""Structured Streaming jobs: trace ingest, interval densities and the
latest-position table, each restartable from its checkpoint."""
