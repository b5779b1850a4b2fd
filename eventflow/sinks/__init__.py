"""Sinks: time-bucketed text and Parquet folders, topic records."""
