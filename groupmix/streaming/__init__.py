"""Streaming jobs that incrementally update stored tables.

These jobs accept arbitrarily late data, so they set no watermark. Their state would therefore grow
unbounded in Spark's state store, so it is kept in the Parquet tables of a ``Store`` instead.
"""
