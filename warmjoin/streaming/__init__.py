"""Structured Streaming jobs.

Built-in aggregations keep their state in Spark's state store. Logic that depends on per-key
record order runs as DataFrame transformations over persisted tables instead, because a per-key
stateful function would send all records for a hot key through a single task.
"""
