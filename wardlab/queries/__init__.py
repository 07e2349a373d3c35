"""Predefined queries over a directory of Parquet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

The `*_sql` modules contain the DuckDB reference queries that the tests compare against.
"""
