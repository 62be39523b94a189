"""Readers and writers: Parquet tables, CSV exports and archives, the comment topic, table sinks."""
