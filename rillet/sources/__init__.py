"""Readers and writers: named Parquet tables, delimited text, ingestion jobs."""
