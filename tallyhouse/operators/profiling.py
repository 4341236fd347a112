"""Data profiling for tables before they are loaded.

Each profile takes a single scan and shuffles only one fixed-size summary per task.
"""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import named, quote
from tallyhouse.operators.cleaning import nullify_nans


def aggregate_per_column(
    df: DataFrame, metrics_fn: Callable[[str], Mapping[str, Column]]
) -> DataFrame:
    """Aggregate all columns in one pass, returning one row per column with ``column_name`` and its metrics."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(expr.alias(metric) for metric, expr in metrics_fn(name).items()),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, non-null count and missing count. NaN counts as missing."""
    dtypes = dict(df.dtypes)

    def build_metrics(name: str) -> dict[str, Column]:
        non_null_count = F.count(named(name))
        return {
            "column_no": F.lit(df.columns.index(name) + 1),
            "data_type": F.lit(dtypes[name]),
            "non_null_count": non_null_count,
            "missing_count": F.count("*") - non_null_count,
        }

    return aggregate_per_column(nullify_nans(df), build_metrics)


def profile_distinct_counts(df: DataFrame, hll_precision: int = 14) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog. The default precision has a standard error of 0.8%."""

    def build_metrics(name: str) -> dict[str, Column]:
        value = named(name)
        # Hash first so the sketch accepts any data type and counts empty strings, which it would otherwise skip.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), hll_precision
        )
        return {
            "non_null_count": F.count(value),
            "distinct_estimate": F.hll_sketch_estimate(sketch),
        }

    return aggregate_per_column(nullify_nans(df), build_metrics)


def profile_quantiles(
    df: DataFrame, percentiles: Sequence[int], relative_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles of each double column, with a relative rank error of at most ``relative_error``."""
    doubles_df = df.select(
        *(named(name) for name, dtype in df.dtypes if dtype == "double")
    )
    probabilities = [percentile / 100 for percentile in percentiles]

    def build_metrics(name: str) -> dict[str, Column]:
        estimates = F.percentile_approx(
            named(name), probabilities, ceil(1 / relative_error)
        )
        return {"value_count": F.count(named(name)), "estimates": estimates}

    return (
        aggregate_per_column(nullify_nans(doubles_df), build_metrics)
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .select(
            "column_name",
            "pct",
            "value_count",
            F.get("estimates", "place").alias("estimate"),
        )
    )


def find_frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return each column's values that occur in at least a ``min_support`` fraction of the rows, as strings.

    The frequent-items sketch has an error below a tenth of ``min_support``, so every qualifying value is
    reported, and none with a frequency below half of ``min_support``.
    """
    strings_df = df.withColumns(
        {name: named(name).cast("string") for name in df.columns}
    )
    top_k = ceil(2 / min_support)
    max_tracked = ceil(40 / min_support)

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "rows": F.count("*"),
            "top": F.expr(f"approx_top_k({quote(name)}, {top_k}, {max_tracked})"),
        }

    return (
        aggregate_per_column(strings_df, build_metrics)
        .select(
            "column_name",
            "rows",
            F.inline("top").alias("frequent_value", "estimated_count"),
        )
        .filter(F.col("frequent_value").isNotNull())
        .filter(F.col("estimated_count") >= 0.75 * min_support * F.col("rows"))
        .drop("rows")
    )
