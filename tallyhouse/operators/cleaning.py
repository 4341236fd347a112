"""Data cleaning steps for loads: missing value handling, deduplication and column removal."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import FLOATING_TYPES, named, quote, require_columns
from tallyhouse.functions.numbers import null_if_nan
from tallyhouse.functions.text import concat_matching_names, null_if_marker
from tallyhouse.operators.sieve import MAY_MATCH, SIEVE_KEYS, apply_bloom_filter
from tallyhouse.storage.scratch import Scratch, observe_metrics


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Raises on an unknown column, since that indicates schema drift in the source."""
    require_columns(rows, names)
    return rows.drop(*names)


def rename_columns(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order. Raises on an unknown column."""
    require_columns(rows, column_mapping)
    return rows.withColumnsRenamed(dict(column_mapping))


def nullify_nans(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in rows.dtypes if dtype in FLOATING_TYPES]
    return rows.withColumns({name: null_if_nan(named(name)) for name in float_cols})


def nullify_missing_markers(rows: DataFrame) -> DataFrame:
    """Replace missing-value markers, such as empty strings and ``NA``, with null in every string column."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns({name: null_if_marker(named(name)) for name in string_cols})


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, treating null and NaN as the same missing value."""
    return nullify_nans(rows).distinct()


def drop_incomplete_and_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop rows containing null or NaN, then deduplicate. Filtering first avoids shuffling incomplete rows."""
    return rows.na.drop(subset=[quote(name) for name in rows.columns]).distinct()


def audit_dropped_rows(rows: DataFrame) -> DataFrame:
    """Count the rows that :func:`drop_incomplete_and_duplicate_rows` removes, by pattern of missing columns.

    Only duplicate candidates are shuffled and compared by value; the remaining rows are just counted by pattern.
    Finding the candidates takes an extra scan, so the input should be read from storage.
    """
    null_pattern = concat_matching_names(
        {name: named(name).isNull() for name in rows.columns}
    )
    partial_counts_df = _count_by_pattern(nullify_nans(rows), null_pattern)
    counts_df = partial_counts_df.groupBy(
        F.coalesce("_pattern", F.lit("")).alias("missing_columns")
    ).agg(
        F.sum("_rows").alias("input_rows"),
        F.zeroifnull(F.sum("_distinct")).alias("distinct_rows"),
    )
    return counts_df.selectExpr(
        "missing_columns",
        "input_rows",
        "input_rows - distinct_rows AS repeats_dropped",
        "if(missing_columns = '', 0, distinct_rows) AS incomplete_dropped",
        "if(missing_columns = '', distinct_rows, 0) AS rows_kept",
    )


def _count_by_pattern(rows: DataFrame, null_pattern: Column) -> DataFrame:
    """Return partial ``_rows`` and ``_distinct`` counts that sum to the totals for each ``_pattern``."""
    scratch = Scratch(rows.sparkSession)
    hashed_df = rows.withColumn("_hash", _row_hash(rows))
    hashes_df, observation = observe_metrics(
        hashed_df.groupBy("_hash").count(), total=F.zeroifnull(F.sum("count"))
    )
    duplicate_hashes_df, metrics = scratch.save_measured(
        hashes_df.filter("count > 1").select("_hash")
    )
    # Skip the Bloom filter when most rows would pass it, as it would cost more than it saves.
    if metrics["rows"] > min(observation.get["rows"] / 2, SIEVE_KEYS):
        return _count_by_value(rows, null_pattern)

    has_null = reduce(or_, (named(name).isNull() for name in rows.columns))
    candidates_df = apply_bloom_filter(
        hashed_df, duplicate_hashes_df, "_hash", "left"
    ).filter(F.col(MAY_MATCH) | has_null)
    values = [
        F.when(F.col(MAY_MATCH), named(name)).alias(name) for name in rows.columns
    ]
    # Materialize before grouping, or a task with only duplicates would hold both the filter and all its rows in memory.
    saved_df, metrics = scratch.save_measured(
        candidates_df.select(MAY_MATCH, null_pattern.alias("_pattern"), *values)
    )
    compared_df = _count_by_value(
        saved_df.filter(MAY_MATCH).drop(MAY_MATCH, "_pattern"), null_pattern
    )

    # All remaining rows are unique, and those that weren't saved have no nulls.
    incomplete_df = saved_df.filter(~F.col(MAY_MATCH)).selectExpr(
        "_pattern", "1 AS _rows"
    )
    unsaved_count = observation.get["total"] - metrics["rows"]
    complete_df = rows.sparkSession.sql(
        "SELECT '' AS _pattern, ? AS _rows", [unsaved_count]
    ).filter("_rows > 0")
    return compared_df.unionByName(
        incomplete_df.unionByName(complete_df).withColumn("_distinct", F.col("_rows"))
    )


def _count_by_value(rows: DataFrame, null_pattern: Column) -> DataFrame:
    """Return counts like :func:`_count_by_pattern`, with one entry per distinct row. Shuffles all columns."""
    counts_df = rows.groupBy(*map(named, rows.columns)).agg(F.count("*").alias("_rows"))
    return counts_df.select(
        null_pattern.alias("_pattern"), "_rows", F.lit(1).alias("_distinct")
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash each row. Map and collated string contents are excluded because equal values can differ in bytes."""
    hash_inputs = [
        named(name).isNull() if "map<" in dtype or " collate " in dtype else named(name)
        for name, dtype in rows.dtypes
    ]
    return F.xxhash64(*hash_inputs)
