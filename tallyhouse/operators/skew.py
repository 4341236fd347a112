"""Skew-aware joins for data in which a few hot keys may account for a large share of the rows.

Adaptive query execution also splits hot keys, but it measures compressed size, and rows sharing a key compress well.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import named

# A key is hot if it meets the minimum row count and either reaches this share or would fill a shuffle partition.
HOT_KEY_MIN_SHARE = 0.01
HOT_KEY_MIN_ROWS = 100

_SALT = "_salt"


def find_hot_keys(df: DataFrame, *columns: str) -> dict:
    """Return the hot values pooled across ``columns`` with their shares, most frequent first. Nulls are included.

    Uses a fixed-size sketch and returns at most 100 keys or one per shuffle partition, whichever is greater.
    """
    top_k = max(round(1 / HOT_KEY_MIN_SHARE), _get_shuffle_partitions(df))
    keys_df = df.select(F.explode(F.array(*map(named, columns))).alias("key"))
    total, key_counts = keys_df.selectExpr(
        "count(*)", f"approx_top_k(key, {top_k}, {4 * top_k})"
    ).first()
    return {
        key: count / total
        for key, count in key_counts
        if count >= max(total / top_k, HOT_KEY_MIN_ROWS)
    }


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that spreads each hot key of ``df`` across tasks.

    A ``lookup_df`` within the session's broadcast threshold needs no shuffle. Otherwise, hot keys are salted in
    proportion to their share of the rows. Pass ``keys_from`` to detect hot keys there instead, which avoids
    evaluating an expensive ``df`` twice.
    """
    hot_keys = (
        {}
        if fits_broadcast(lookup_df)
        else find_hot_keys(df if keys_from is None else keys_from, join_key)
    )
    if not hot_keys:
        return df.join(lookup_df, join_key, how)
    num_buckets = _salt_bucket_count(
        named(join_key), hot_keys, _get_shuffle_partitions(df)
    )
    # Derive the salt from a row hash so task retries are deterministic. Maps must be cast to string to be hashed.
    hash_inputs = [
        (
            named(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else named(name)
        )
        for name, dtype in df.dtypes
    ]
    salted_df = df.withColumn(
        _SALT,
        F.when(num_buckets > 1, F.pmod(F.hash(*hash_inputs), num_buckets)).otherwise(0),
    )
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [join_key, _SALT], how).drop(_SALT)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast threshold. Does not trigger a job."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_bucket_count(key: Column, hot_keys: dict, num_partitions: int) -> Column:
    """Return a key's salt bucket count: a power of two that keeps each bucket within an eighth of a partition."""
    keys_by_bucket_count: dict[int, list] = {}
    for value, share in hot_keys.items():
        keys_by_bucket_count.setdefault(
            2 ** ceil(8 * share * num_partitions).bit_length(), []
        ).append(value)
    cases = [
        F.when(
            key.isin([value for value in values if value is not None])
            | key.isNull() & (None in values),
            count,
        )
        for count, values in keys_by_bucket_count.items()
    ]
    return F.coalesce(*cases, F.lit(1))
