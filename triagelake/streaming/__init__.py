"""Structured Streaming views over the session tables.

Streams read Parquet or JSON files as they arrive.  Results that must
survive a restart go to durable sinks: Parquet file sinks for appended rows,
and atomically replaced tables for small running aggregates.  Every query
takes a checkpoint location and a trigger, so the same code runs
continuously or drains what is available and stops.
"""
