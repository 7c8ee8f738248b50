"""Readers and writers for source files, zip archives, Parquet tables and JDBC databases."""
