"""Structured Streaming jobs. Each resumes from its checkpoint and returns whether it processed all available input."""
