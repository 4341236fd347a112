"""Operators that need a global ordering, implemented without a single-partition sort."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.columns import named
from tallyhouse.operators.relational import union_distinct
from tallyhouse.storage.scratch import Scratch

PARTITION_ID = "_piece"
ROW_POSITION = "_place"

# Four levels of blocks of this size cover the full 64-bit integer range.
_BLOCK_SIZE = 2**16
_BLOCK_LEVELS = 4


def in_ordered_pieces(
    rows: DataFrame, order: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Range-partition the rows by ``order`` into balanced, sorted partitions, regardless of value distribution.

    ``PARTITION_ID`` identifies the partition, and ``ROW_POSITION`` increments by one per row within it. The
    result is materialized because the range bounds are sampled and would differ between evaluations.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        PARTITION_ID: F.spark_partition_id(),
        ROW_POSITION: F.monotonically_increasing_id(),
    }
    return scratch.save(sorted_df.withColumns(position_cols))


def number_rows(
    rows: DataFrame, order: Sequence[str], output_col: str, start: int, scratch: Scratch
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_col``, sorted by ``order``, which should be unique."""
    partitioned_df = in_ordered_pieces(rows, order, scratch)
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        partitioned_df.groupBy(PARTITION_ID)
        .agg(F.min(ROW_POSITION), F.count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][PARTITION_ID] + 1 if partition_stats else 1)
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = start - first_position
        start += row_count
    offset = F.expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[{PARTITION_ID}]"
    )
    return partitioned_df.withColumn(output_col, F.col(ROW_POSITION) + offset).drop(
        PARTITION_ID, ROW_POSITION
    )


def add_running_aggregate(
    rows: DataFrame,
    key: str,
    order: str,
    agg_fn: Callable[[str], Column],
    col: str,
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add the running sum, minimum or maximum of ``col`` per key as ``output_col``, sorted by ``order``."""
    return add_running_aggregates(
        rows, [key], order, agg_fn, {output_col: col}, scratch
    )


def add_running_aggregates(
    rows: DataFrame,
    key_cols: Sequence[str],
    order: str,
    agg_fn: Callable[[str], Column],
    columns: Mapping[str, str],
    scratch: Scratch,
) -> DataFrame:
    """Like :func:`add_running_aggregate`, for a composite key and multiple ``columns`` (output name to input name).

    The window runs within each range partition. An extra leading row carries over the key's aggregate from
    the preceding partitions.
    """
    sorted_df = in_ordered_pieces(rows, [*key_cols, order], scratch)
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy(PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = Window.partitionBy(*key_cols, PARTITION_ID).orderBy(ROW_POSITION)
    summary_df = sorted_df.groupBy(*key_cols, PARTITION_ID).agg(
        *(agg_fn(col).alias(col) for col in columns.values())
    )
    carryover_df = summary_df.withColumns(
        {col: agg_fn(col).over(preceding_window) for col in columns.values()}
    )
    return (
        sorted_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(
            {
                output_col: agg_fn(col).over(running_window)
                for output_col, col in columns.items()
            }
        )
        .filter(F.col(ROW_POSITION).isNotNull())
        .drop(PARTITION_ID, ROW_POSITION)
    )


def find_gaps(rows: DataFrame, column: str) -> DataFrame:
    """Return the gaps in an integer column as ranges from ``first_missing`` to ``last_missing``.

    Values are sorted only within fixed-width blocks. Each block is then rolled up into one range in a wider block.
    """
    value = named(column)
    ranges_df = rows.filter(value.isNotNull()).select(
        value.alias("low"), value.alias("high"), value.alias("block")
    )
    level_dfs = []
    for level in range(_BLOCK_LEVELS):
        ranges_df = ranges_df.withColumn("block", F.expr(f"block DIV {_BLOCK_SIZE}"))
        level_dfs.append(ranges_df.withColumn("level", F.lit(level)))
        ranges_df = ranges_df.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        union_distinct(level_dfs)
        .withColumn(
            "next",
            F.lead("low").over(Window.partitionBy("level", "block").orderBy("low")),
        )
        .filter("next - 1 > high")
        .selectExpr("high + 1 AS first_missing", "next - 1 AS last_missing")
    )
