"""Batch jobs that read from and write to file paths and data stores."""
