"""Data sources and sinks: message brokers, Parquet tables, the catalog and scratch storage."""
