"""Reads and writes: Parquet tables, CSV files, split folders, JSON records, models."""
