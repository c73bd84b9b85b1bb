"""Structured Streaming jobs over the change feed and the raw extract.

Every job keeps its progress (and any operator state) in a checkpoint folder,
so a stopped job restarted with the same checkpoint resumes without losing or
repeating input. Sinks are either Spark's exactly-once Parquet file sink or
per-batch folders published once per batch id.
"""
