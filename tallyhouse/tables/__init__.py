"""Parquet tables in the Spark catalog, with constraints and atomic changes."""
