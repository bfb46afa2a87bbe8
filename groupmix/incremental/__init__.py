"""Incremental jobs that merge new data into stored tables."""
