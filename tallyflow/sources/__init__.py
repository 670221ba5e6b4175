"""Readers for the feeds: Parquet tables, fixed record layouts and delimited text."""
