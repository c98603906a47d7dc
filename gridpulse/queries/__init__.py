"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL,
a matching ``*_SQL`` constant holds an independent DuckDB implementation, and the tests compare the two.
"""
