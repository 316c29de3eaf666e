"""Streaming jobs that incrementally update result tables as raw data arrives.

Ledger exports contain duplicates and rows that arrive months late, and each row must be counted
exactly once. A watermark would drop late data, and without one Spark's state store would grow
unbounded. These jobs therefore keep their state in Parquet tables partitioned by block time, and
each batch reads and rewrites only the affected partitions.
"""
