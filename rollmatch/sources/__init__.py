"""Readers and writers: feed responses, relational tables, Parquet tables and profile CSV."""
