"""Structured Streaming jobs: continuous latest-version merges and file registration."""
