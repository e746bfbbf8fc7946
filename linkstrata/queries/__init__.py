"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write files take an optional ``output`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests
use as a reference to verify query results.
"""
