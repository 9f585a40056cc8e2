"""Fraud analytics for labelled card transactions on Apache Spark."""

__version__ = "0.1.0"
