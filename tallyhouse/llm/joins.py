"""Join a large, wide DataFrame to a lookup table that matches only some of its rows.

A fixed-size Bloom filter keeps most unmatched rows out of the shuffle. It has no false negatives, so a lookup
table too large for the filter only degrades to the cost of a regular join. Hot keys are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sieve import MAY_MATCH, apply_bloom_filter
from tallyhouse.operators.skew import fits_broadcast, lookup_join


def prefilter_by_key(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows whose ``join_key`` is in ``lookup_df``, plus some false positives, without shuffling ``df``."""
    return (
        apply_bloom_filter(df, lookup_df, join_key, "inner")
        .filter(MAY_MATCH)
        .drop(MAY_MATCH)
    )


def get_prefilter_rejects(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows that :func:`prefilter_by_key` drops. None of them has its ``join_key`` in ``lookup_df``."""
    return (
        apply_bloom_filter(df, lookup_df, join_key, "left")
        .filter(~F.col(MAY_MATCH))
        .drop(MAY_MATCH)
    )


def sparse_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``. Both are read more than once, so they should be materialized."""
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, join_key)
    return lookup_join(prefilter_by_key(df, lookup_df, join_key), lookup_df, join_key)


def sparse_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join ``df`` to ``lookup_df``. Both are read more than once, so they should be materialized."""
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, join_key, "left")
    joined_df = lookup_join(
        prefilter_by_key(df, lookup_df, join_key), lookup_df, join_key, "left"
    )
    return joined_df.unionByName(
        get_prefilter_rejects(df, lookup_df, join_key), allowMissingColumns=True
    )
