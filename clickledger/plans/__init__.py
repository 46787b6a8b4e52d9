"""Batch jobs and queries: each reads the input tables, applies operators and stores the result.

Every query takes ``(spark, source)`` and returns a DataFrame. Queries that write output also take
a ``destination``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB SQL queries for the default settings. They share
no code with the jobs, and the tests compare the results of the two implementations.
"""
