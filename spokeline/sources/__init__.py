"""Data sources and sinks: files, topics, keyed tables, document collections and search indexes."""
