"""Readers and writers: CSV, split text lines and Parquet in; Parquet and
delimited text out, published by releases."""

from starhouse.sources.readers import read_source, scan_csv_inferred

__all__ = [ "read_source", "scan_csv_inferred"]
