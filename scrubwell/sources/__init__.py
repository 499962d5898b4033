"""Data sources and sinks for files, tables and intermediate results."""
