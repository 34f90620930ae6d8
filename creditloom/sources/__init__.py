"""Readers and writers for Parquet tables, CSV files, raw CSV text and keyed upsert tables."""
