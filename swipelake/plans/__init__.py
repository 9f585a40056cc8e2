"""Batch jobs. Each takes a SparkSession and settings, and reads from and writes to the data lake."""
