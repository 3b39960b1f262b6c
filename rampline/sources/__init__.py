"""Readers and writers: input schemas, wire formats and Parquet tables partitioned by day."""
