"""Data sources and sinks: the exchange API, topics, Parquet tables and databases."""
