"""Deterministic sampling of Parquet files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**32


def sample_file_rows(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Take a Bernoulli sample of a Parquet scan. Duplicate rows are sampled independently.

    Rows are selected by a hash of their file path and row index. Unlike ``DataFrame.sample``, this doesn't depend
    on how the files are split into tasks, so the same files yield the same sample on any cluster.
    """
    bucket = F.pmod(
        F.xxhash64("_metadata.file_path", "_metadata.row_index", F.lit(seed)),
        F.lit(_HASH_BUCKETS),
    )
    return df.filter(bucket < fraction * _HASH_BUCKETS)
