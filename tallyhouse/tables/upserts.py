"""Merge an extract or keyed changes into a table with one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.columns import quote
from tallyhouse.operators.changes import apply_changes
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables.catalog import WriterCheckpoint, Table


def upsert(
    table: Table, df: DataFrame, key: str, deduplicate: Callable[[DataFrame], DataFrame]
) -> int:
    """Upsert ``df`` into a table, creating the table if needed, and return its new row count.

    ``deduplicate`` must reduce its input to one row per key and preserve the columns. It only receives the
    existing rows whose key appears in ``df``; other existing rows are copied unchanged.
    """
    if not table.exists():
        return table.replace(deduplicate(df))
    with Scratch(table.spark) as scratch:
        source_df = scratch.save(deduplicate(df))
        target_df = table.read()
        merged_df = deduplicate(
            target_df.join(source_df, key, "left_semi").unionByName(source_df)
        )
        return table.replace(
            target_df.join(source_df, key, "left_anti").unionByName(merged_df)
        )


def write_changes(
    table: Table,
    changes_df: DataFrame,
    key_columns: Sequence[str],
    checkpoint: WriterCheckpoint | None = None,
) -> None:
    """Atomically upsert or delete whole rows. Expects at most one change per key.

    For a range-partitioned table, only affected ranges are read and rewritten. The range column must be a key column.
    """
    affected_ranges = table.ranges_of(changes_df)
    table.rewrite(
        affected_ranges,
        apply_changes(
            table.read(affected_ranges),
            table.state().spec.aligned(changes_df),
            key_columns,
        ),
        checkpoint,
    )


def append_new_rows(table: Table, df: DataFrame) -> int:
    """Append rows not already in the table, using null-safe equality, and return the number appended."""
    if table.exists():
        target_df = table.read().distinct()
        df = df.join(
            target_df,
            [df[quote(name)].eqNullSafe(target_df[quote(name)]) for name in df.columns],
            "anti",
        )
    return table.append(df)
