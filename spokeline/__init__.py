"""Batch and streaming Spark jobs for bike-share trip data."""

__version__ = "0.1.0"
