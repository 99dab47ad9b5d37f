"""Batch jobs that write tables: loads, builds, incremental merges and maintenance."""
