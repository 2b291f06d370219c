"""Flows that chain several jobs in one Spark application."""
