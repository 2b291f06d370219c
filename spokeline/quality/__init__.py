"""Data quality: cleaning, profiling and reconciliation."""
