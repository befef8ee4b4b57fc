"""Readers and writers: the Parquet lake, named tables, shard text and message topics."""
