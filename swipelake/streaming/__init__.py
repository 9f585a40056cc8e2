"""Structured Streaming jobs over incoming CSV files and the change feed."""
