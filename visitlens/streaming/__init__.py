"""Structured Streaming jobs: drop-folder loading, live conversion labels, request scoring."""
