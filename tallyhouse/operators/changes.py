"""Change data capture (CDC) operators: deduplication by key, merges, snapshot diffs and version history.

A change record is a full row of its table plus the ``deleted`` flag.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.ordering import PARTITION_ID, in_ordered_pieces
from tallyhouse.storage.scratch import Scratch

DELETED = "deleted"


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key. Nulls sort lowest.

    Uses an aggregation instead of a window, so a hot key shuffles only one row per task.
    """
    return _one_per_key(df, key_cols, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` value for each key. See :func:`latest_per_key`."""
    return _one_per_key(df, key_cols, order_by, F.min_by)


def _one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in key_cols))
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_fn(value_struct, F.struct(*order_by)).alias("_picked")
    )
    return deduplicated_df.select(*key_cols, "_picked.*").select(*df.columns)


def apply_changes(
    df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply full-row upserts and deletes to ``df``. Expects at most one change per key."""
    unchanged_df = df.join(
        changes_df.select(*key_cols), list(key_cols), "left_anti"
    ).select(*df.columns)
    return unchanged_df.unionByName(
        changes_df.filter(~F.col(DELETED)).select(*df.columns)
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compare two snapshots of a keyed table.

    Returns one row per key that differs: ``difference`` is ``added``, ``removed`` or ``changed``,
    ``changed_columns`` lists the modified columns, and the ``old`` and ``new`` structs hold each side's values.
    """
    value_cols = [name for name in old_df.columns if name not in key_cols]
    before, after = F.col("old"), F.col("new")
    joined_df = old_df.select(*key_cols, F.struct(*value_cols).alias("old")).join(
        new_df.select(*key_cols, F.struct(*value_cols).alias("new")),
        list(key_cols),
        "full",
    )
    changed_cols = concat_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in value_cols}
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return joined_df.filter(~before.eqNullSafe(after)).select(
        *key_cols,
        change_type.alias("difference"),
        F.when(change_type == "changed", changed_cols).alias("changed_columns"),
        before,
        after,
    )


def build_version_history(
    df: DataFrame, changes_df: DataFrame, key: str, order_by: str, scratch: Scratch
) -> DataFrame:
    """Build an SCD Type 2 history with ``version_no``, ``from_change`` and ``to_change``.

    ``df`` holds the initial versions. Changes are sequenced by ``order_by``, which must be unique. Each change
    closes its key's current version and, unless it is a delete, opens a new one.

    A hot key's changes are spread across range partitions. Windows run within each partition, and
    cross-partition state comes from a summary with one row per key and partition.
    """
    value_cols = [name for name in df.columns if name != key]
    partitioned_df = in_ordered_pieces(changes_df, [key, order_by], scratch)
    upsert_count = F.count_if(~F.col(DELETED))

    summary_window = Window.partitionBy(key).orderBy(PARTITION_ID)
    prior_version_count = (
        F.zeroifnull("_stored")
        + F.sum("_opened").over(summary_window)
        - F.col("_opened")
    )
    partition_summary_df = (
        partitioned_df.groupBy(key, PARTITION_ID)
        .agg(upsert_count.alias("_opened"), F.min(order_by).alias("_first"))
        .join(df.select(key, F.lit(1).alias("_stored")), key, "left")
        .select(
            key,
            PARTITION_ID,
            prior_version_count.alias("_opened_earlier"),
            F.lead("_first").over(summary_window).alias("_first_of_next"),
        )
    )
    partition_window = Window.partitionBy(key, PARTITION_ID).orderBy(order_by)
    new_versions_df = partitioned_df.join(
        partition_summary_df, [key, PARTITION_ID]
    ).select(
        key,
        (F.col("_opened_earlier") + upsert_count.over(partition_window))
        .cast("int")
        .alias("version_no"),
        *value_cols,
        F.col(order_by).alias("from_change"),
        F.coalesce(F.lead(order_by).over(partition_window), "_first_of_next").alias(
            "to_change"
        ),
        DELETED,
    )
    first_changes_df = partitioned_df.groupBy(key).agg(
        F.min(order_by).alias("to_change")
    )
    initial_df = df.join(first_changes_df, key, "left").withColumn(
        "version_no", F.lit(1)
    )
    return (
        new_versions_df.filter(~F.col(DELETED))
        .drop(DELETED)
        .unionByName(initial_df, allowMissingColumns=True)
    )
