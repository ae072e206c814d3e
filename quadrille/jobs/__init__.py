"""Predefined jobs that run against a data directory.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write data also take an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
contain equivalent DuckDB SQL queries, and the tests compare the results of the two.
"""
