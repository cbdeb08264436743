"""Data sources and sinks: topics, bronze text files, Parquet tables and feed captures."""
