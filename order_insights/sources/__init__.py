"""Readers and writers for Parquet tables, CSV files, CSV drops and keyed tables."""
