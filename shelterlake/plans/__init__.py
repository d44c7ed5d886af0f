"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Each table is stored as ``<name>.parquet``. Queries that modify the warehouse run on a clone in
the scratch directory and return the result, providing a dry run of the job without side effects.
Each ``*_sql`` module defines equivalent DuckDB queries that the tests use as a reference.
"""
