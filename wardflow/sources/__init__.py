"""Readers and writers for Parquet folders, catalog databases, stores, JDBC and delimited text."""
