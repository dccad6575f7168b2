"""Readers, writers and line parsers: text, JSON, Parquet, JDBC and catalog tables."""
