"""Readers and writers for input tables, CSV files, relational databases and Parquet tables."""
