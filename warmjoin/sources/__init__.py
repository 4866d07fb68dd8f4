"""Readers and writers for tables, logs, Avro archives and broker topics."""
