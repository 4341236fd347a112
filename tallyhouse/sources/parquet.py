"""Parquet sources."""

from pyspark.sql import DataFrame, SparkSession


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of dataset ``name`` under ``data_dir``. It may be a single file or a directory of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset using the schema stored in its Parquet files."""
    return spark.read.parquet(dataset_path(data_dir, name))
