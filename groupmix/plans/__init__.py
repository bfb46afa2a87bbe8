"""Batch jobs, grouped by domain.

Each job has a DataFrame-to-DataFrame transformation that holds the logic, and an entry point taking
``(spark, data_dir)`` that loads the tables, applies the transformation and writes any outputs.
A ``.sql`` file next to a job is its reference query in plain DuckDB SQL; the tests compare the two.
"""
