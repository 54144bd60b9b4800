"""Readers and writers: CSV, the landing-file record parser, Parquet and model sinks."""
