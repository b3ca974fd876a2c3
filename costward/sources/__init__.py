"""Readers and writers for datasets, CSV files, landing areas, Parquet tables and the catalog."""
