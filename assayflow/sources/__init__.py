"""Readers: the lab tables (Parquet), raw upload lines and delimited text files."""
