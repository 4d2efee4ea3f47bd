"""Readers and writers: Parquet and CSV listings, raw CSV records, study results."""
