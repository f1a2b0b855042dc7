"""Readers and writers for Parquet tables, snapshots, CSV, standalone files and databases."""
