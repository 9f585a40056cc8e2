"""Readers and writers for CSV exports, Parquet layers, the change feed and the warehouse."""
