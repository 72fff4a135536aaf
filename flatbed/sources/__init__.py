"""Readers and writers: Parquet datasets, CSV, export line tables and JDBC databases."""
