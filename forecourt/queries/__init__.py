"""Predefined queries that run the jobs and analyses on a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a
new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules hold equivalent DuckDB SQL,
so that tests can compare the results.
"""
