"""Readers and writers for CSV extracts, Parquet folders and the warehouse."""
