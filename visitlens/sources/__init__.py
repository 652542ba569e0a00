"""Readers and writers: Parquet tables, CSV export lines, JSON drop files, scoring requests."""
