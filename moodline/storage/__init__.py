"""Parquet tables that support idempotent appends, upserts and running totals."""
