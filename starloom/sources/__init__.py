"""Readers and writers: Parquet tables, CSV exports, topics, JDBC and mart sinks."""
