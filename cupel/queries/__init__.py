"""Predefined jobs and reports over a directory containing the shop's tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist layers write
them to a new lake under ``spark.checkpoint.dir``. Where the result can be expressed in SQL, an
equivalent DuckDB statement is defined next to the query, and the tests compare their results.
"""
