"""Batch jobs that load, maintain and export the sentiment table."""
