"""SQL constructs that take multiple DataFrame calls: unions, ``>= ALL``, key lookups and top rows with ties."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.columns import Columns, to_ddl, named, enforce_schema


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union and deduplicate any number of DataFrames with a single shuffle."""
    return union_all(dfs).distinct()


def union_tables(
    spark: SparkSession, sources: Mapping[str, DataFrame], columns: Columns
) -> DataFrame:
    """Union ``columns`` from each table, with the table name in ``source``. The result is empty if there are none."""
    if not sources:
        return spark.createDataFrame([], to_ddl({"source": "string", **columns}))
    projected_dfs = {
        name: enforce_schema(df.select(*columns), columns)
        for name, df in sources.items()
    }
    return union_labelled(projected_dfs, "source")


def union_labelled(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each one's name."""
    return union_all(
        [
            df.select(F.lit(name).alias(label_col), "*")
            for name, df in dfs_by_name.items()
        ]
    )


def key_equals(key_values: Mapping[str, object]) -> Column:
    """Build an equality predicate on every key column, which Parquet scans push down to skip row groups."""
    return reduce(
        Column.__and__, (named(name) == value for name, value in key_values.items())
    )


def at_least_all(value: Column, subquery_df: DataFrame) -> Column:
    """Build SQL's ``value >= ALL (subquery)`` predicate for a single-column ``subquery_df``.

    True if the subquery is empty, false if it has a larger value, null if a null makes the result unknown, and
    true otherwise. The subquery is reduced to one row of three aggregates, evaluated once as a scalar subquery.
    """
    (subquery_col,) = map(named, subquery_df.columns)
    summary = subquery_df.agg(
        F.struct(
            F.count("*").alias("rows"),
            F.count(subquery_col).alias("known"),
            F.max(subquery_col).alias("top"),
        )
    ).scalar()
    return (
        F.when(summary["rows"] == 0, True)
        .when(value < summary["top"], False)
        .when(value.isNotNull() & (summary["known"] == summary["rows"]), True)
    )


def top_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], metric_col: str
) -> DataFrame:
    """Return the rows with the largest ``metric_col`` in each group, including ties.

    Spark also applies the ``rank`` filter before the shuffle, so each task emits only its local top rows
    and a skewed group is never sent in full to a single task.
    """
    rank = F.rank().over(
        Window.partitionBy(*group_cols).orderBy(named(metric_col).desc())
    )
    return df.withColumn("_place", rank).filter("_place = 1").drop("_place")


def preview(df: DataFrame, key_cols: Sequence[str], limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest keys. Each task keeps a local top-N, avoiding a full sort."""
    return df.orderBy(*key_cols).limit(limit)
