"""Readers and writers: parquet tables, sensor CSV lines, reports and logs."""
