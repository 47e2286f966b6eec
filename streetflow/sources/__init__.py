"""Readers and writers: Parquet tables, simulator XML, CSV, JSON and reports."""
