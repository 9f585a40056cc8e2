"""Utilities for running windows, joins and iterative algorithms safely on skewed data."""
