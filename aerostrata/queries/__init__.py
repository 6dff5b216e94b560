"""Predefined queries over a directory of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new working
directory and never modify ``data_dir``. The ``.sql`` file next to a query holds the equivalent
DuckDB query, built on the views in ``shared_views.sql``; the tests compare the two results.
"""
