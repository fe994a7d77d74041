"""Readers and writers: Parquet tables, CSV log files and tab-separated gazetteer dumps."""
