"""Data quality checks that return or flag the rows violating a table constraint."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import named, quote
from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.skew import lookup_join


@dataclass(frozen=True)
class Check:
    """A row-level SQL condition on ``columns``. As with a SQL CHECK constraint, a null result passes."""

    name: str
    condition: str
    columns: tuple[str, ...]

    def is_broken(self) -> Column:
        """Return a predicate that is true where the condition is false. It is never null."""
        return F.expr(f"({self.condition}) IS FALSE")


def not_null(column: str) -> Check:
    """Build a check that the column is not null."""
    return Check(f"{column}_not_null", f"{quote(column)} IS NOT NULL", (column,))


def max_length(column: str, limit: int) -> Check:
    """Build a check that the column has at most ``limit`` characters."""
    return Check(
        f"{column}_max_length", f"length({quote(column)}) <= {limit}", (column,)
    )


def any_check_fails(checks: Sequence[Check]) -> Column:
    """Return a predicate that is true where a row fails at least one check."""
    return F.expr(
        " OR ".join(f"({check.condition}) IS FALSE" for check in checks) or "false"
    )


def failed_check_names(checks: Sequence[Check]) -> Column:
    """Return the comma-separated names of the checks a row fails, or an empty string if all pass."""
    return concat_matching_names({check.name: check.is_broken() for check in checks})


def find_violations(
    df: DataFrame, checks: Sequence[Check], key_cols: Sequence[str]
) -> DataFrame:
    """Return ``key_cols`` and ``rule_name`` for each failed check of each row, using a single scan."""
    names = F.array(*(F.when(check.is_broken(), check.name) for check in checks))
    return df.filter(any_check_fails(checks)).select(
        *key_cols, F.explode(F.array_compact(names)).alias("rule_name")
    )


def find_missing_values(
    df: DataFrame, required_cols: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    """Return ``key_cols`` and ``column_name`` for each null in a required column."""
    checks = [Check(name, not_null(name).condition, (name,)) for name in required_cols]
    return find_violations(df, checks, key_cols).withColumnRenamed(
        "rule_name", "column_name"
    )


def find_overlong_values(
    df: DataFrame, max_lengths: Mapping[str, int], key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per value that exceeds its column's length limit, with the actual and maximum lengths."""
    length_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.length(named(name)).alias("actual_length"),
            F.lit(limit).alias("max_length"),
        )
        for name, limit in max_lengths.items()
    ]
    invalid_df = df.filter(
        any_check_fails(
            [max_length(name, limit) for name, limit in max_lengths.items()]
        )
    )
    return invalid_df.select(*key_cols, F.inline(F.array(*length_structs))).filter(
        "actual_length > max_length"
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Keys containing a null are ignored."""
    counts_df = (
        df.na.drop(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.filter("row_count > 1")


def find_key_violations(
    df: DataFrame, unique: Sequence[str], primary: str
) -> DataFrame:
    """Validate a primary key and single-column unique constraints with one scan and one shuffle.

    Returns ``column_name``, ``key_value`` as a string and ``row_count`` for each duplicate value, plus one row
    with a null ``key_value`` if the primary key contains nulls.
    """
    key_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            named(name).cast("string").alias("key_value"),
        )
        for name in (primary, *unique)
    ]
    return (
        df.select(F.inline(F.array(*key_structs)))
        .filter(F.col("key_value").isNotNull() | (F.col("column_name") == primary))
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1 OR key_value IS NULL")
    )


def find_orphans(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the rows whose non-null foreign key ``column`` has no match in ``parent_df``."""
    parent_keys_df = parent_df.select(named(parent_key).alias(column))
    return lookup_join(
        df.filter(named(column).isNotNull()), parent_keys_df, column, "left_anti"
    )


def flag_orphans(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where the non-null ``column`` has no matching parent. ``parent_key`` must be unique."""
    parent_keys_df = parent_df.select(
        named(parent_key).alias(column), F.lit(True).alias("_has_parent")
    )
    return (
        lookup_join(df, parent_keys_df, column, "left")
        .withColumn(flag_col, named(column).isNotNull() & F.col("_has_parent").isNull())
        .drop("_has_parent")
    )
