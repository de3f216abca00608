"""Readers and writers: Parquet tables, CSV files, summary lines and versioned folders."""
