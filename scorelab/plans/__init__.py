"""Job definitions. Each job reads tables from a data directory, applies operators and models, and returns a DataFrame.

Jobs are called as ``job(spark, data_dir)``. Jobs that also write tables, models or reports take an
``output_dir``; policy settings are keyword arguments. Each ``*_sql`` module contains DuckDB SQL reference
implementations of the corresponding jobs, which the tests use to verify the Spark results.
"""
