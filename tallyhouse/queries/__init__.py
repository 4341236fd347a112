"""Predefined queries over a directory of Parquet datasets.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a temporary namespace,
so the source datasets are never modified. The ``_SQL`` constant following a query is its DuckDB equivalent,
written against views named after the datasets. The tests compare the two results.
"""
