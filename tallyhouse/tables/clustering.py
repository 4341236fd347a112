"""Data layouts used instead of indexes: clustering for lookups, bucketing for joins, range partitioning for merges."""

from collections.abc import Sequence
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.tables.catalog import Table
from tallyhouse.tables.spec import Buckets, Ranges

# Each bucket is read and sorted by a single task.
ROWS_PER_BUCKET = 20_000_000

# Spark's default limit.
_MAX_BUCKETS = 100_000

# Changing one row rewrites its whole range partition. The cap on planned ranges leaves room for 8x table growth.
IDS_PER_RANGE = 5_000_000
_FEWEST_RANGES, _MOST_RANGES = 4, 8192


def cluster_table(
    table: Table,
    key_columns: Sequence[str],
    df: DataFrame | None = None,
    files: int | None = None,
) -> None:
    """Overwrite the table with ``df``, or its own rows, in sorted files covering disjoint ranges of ``key_columns``.

    A filter on the key can then skip row groups using their min/max statistics. The rewrite also compacts the
    small files left by frequent appends. Spark chooses the number of ``files`` by default.
    """
    df = table.read() if df is None else df
    repartitioned_df = (
        df.repartitionByRange(files, *key_columns)
        if files
        else df.repartitionByRange(*key_columns)
    )
    spec = (
        replace(table.state().spec, buckets=None, ranges=None)
        if table.exists()
        else None
    )
    table.replace(repartitioned_df.sortWithinPartitions(*key_columns), spec)


def plan_buckets(df: DataFrame, column: str) -> Buckets:
    """Choose enough buckets to use every core and to limit each bucket to about ``ROWS_PER_BUCKET`` rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return Buckets(
        column, min(max(parallelism, ceil(df.count() / ROWS_PER_BUCKET)), _MAX_BUCKETS)
    )


def bucket(table: Table, column: str, count: int | None = None) -> None:
    """Rewrite a table bucketed by a unique column. Later writes preserve the bucketing.

    Merges and transfers on that column then shuffle only the incoming rows, never the table.
    """
    df = table.read()
    bucket_spec = Buckets(column, count) if count else plan_buckets(df, column)
    table.replace(df, replace(table.state().spec, buckets=bucket_spec, ranges=None))


def plan_ranges(df: DataFrame, column: str) -> Ranges:
    """Choose a range width of about ``IDS_PER_RANGE`` serial ids, adjusted to avoid too few or too many ranges."""
    id_span = max(df.agg(F.max(column)).first()[0] or 0, 0) + 1
    return Ranges(
        column,
        ceil(
            id_span
            / min(max(ceil(id_span / IDS_PER_RANGE), _FEWEST_RANGES), _MOST_RANGES)
        ),
    )


def divide(table: Table, column: str, width: int | None = None) -> None:
    """Rewrite a table range-partitioned by a serial id, compacting small files. Later writes preserve the layout.

    Merges and replayed transfers then read and rewrite only the affected partitions.
    """
    df = table.read()
    range_spec = Ranges(column, width) if width else plan_ranges(df, column)
    table.replace(df, replace(table.state().spec, buckets=None, ranges=range_spec))


def lookup_by_keys(table: Table, keys_df: DataFrame) -> DataFrame:
    """Return each row that matches ``keys_df`` once. ``keys_df`` must have the table's key columns, in order.

    A min/max filter on the first key column is pushed down to the scan, so files outside that range are skipped.
    """
    distinct_keys_df = keys_df.na.drop().distinct()
    leading_key = keys_df.columns[0]
    df = table.read()
    in_range = F.col(leading_key).between(
        keys_df.agg(F.min(leading_key)).scalar(),
        keys_df.agg(F.max(leading_key)).scalar(),
    )
    return (
        df.filter(in_range)
        .join(distinct_keys_df, keys_df.columns, "left_semi")
        .select(*df.columns)
    )
