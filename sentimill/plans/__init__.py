"""Batch jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that also write
tables or reports accept an ``output_dir``, which defaults to a new directory under the shared
``spark.checkpoint.dir``. Each ``*_sql`` module contains DuckDB SQL reference implementations of the
corresponding jobs, which the tests use to verify their results.
"""
