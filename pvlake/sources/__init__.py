"""Readers and writers: named tables, raw log folders, the date-partitioned lake, the topic, CSV and Parquet sinks."""
