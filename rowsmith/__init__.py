"""Prepare, profile, validate and classify tabular data on Spark."""

__version__ = "0.1.0"
