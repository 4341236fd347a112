"""Connectors for Parquet and CSV files, staging areas, databases and paginated APIs."""
