"""Partitioned Parquet datasets, zones and scratch space on any file system Spark supports."""
