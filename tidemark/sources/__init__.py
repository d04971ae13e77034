"""Readers and writers: Parquet tables, delimited text, JSON, Avro."""
