"""Readers and writers: Parquet tables, JSON page files and CSV sheets."""
