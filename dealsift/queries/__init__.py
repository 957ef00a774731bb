"""Predefined queries: functions that take a SparkSession and an input table directory and return a DataFrame.

The input directory contains the ``schemas.INPUT_TABLES`` tables as ``<name>.parquet`` and is never modified. Queries
that run a job write to a new directory under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql``
with independent DuckDB SQL reference implementations for the tests.
"""
