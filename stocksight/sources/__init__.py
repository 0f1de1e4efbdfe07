"""Readers and writers: declared-schema scans, conforming, Parquet and CSV sinks."""
