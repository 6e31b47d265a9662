"""Readers and writers: Parquet tables, typed CSV round files, name-map JSON, sinks."""
