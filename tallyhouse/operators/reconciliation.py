"""Source-to-target reconciliation using checksums instead of a row-level join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import named, enforce_schema


def reconcile(
    source_df: DataFrame, target_df: DataFrame, group_col: Column
) -> DataFrame:
    """Return ``source_rows``, ``copy_rows`` and ``same_rows`` (whether the contents match) for each group.

    Each side is reduced to a count and a sum of row hashes per group. Row order is ignored, duplicates are
    counted, and only the aggregates are shuffled.
    """
    columns = [named(name) for name in source_df.columns]
    # The hash skips nulls, so null flags are needed to detect a value that moves to an adjacent null column.
    row_hash = F.xxhash64(*columns, *(col.isNull() for col in columns)).cast(
        "decimal(20,0)"
    )
    combined_df = source_df.withColumn("_side", F.lit(1)).unionByName(
        enforce_schema(target_df, dict(source_df.dtypes)).withColumn("_side", F.lit(-1))
    )
    side = F.col("_side")
    return combined_df.groupBy(group_col).agg(
        F.count_if(side > 0).alias("source_rows"),
        F.count_if(side < 0).alias("copy_rows"),
        ((F.sum(side) == 0) & (F.sum(side * row_hash) == 0)).alias("same_rows"),
    )
