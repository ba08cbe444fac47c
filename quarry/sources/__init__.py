"""Readers and writers: Parquet tables, text logs and room-statistics files."""
