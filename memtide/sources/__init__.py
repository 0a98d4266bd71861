"""Data sources and sinks: broker topics, Parquet datasets and output tables."""
