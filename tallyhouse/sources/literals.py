"""Build small DataFrames from literal rows, like SQL's ``VALUES``."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.columns import Columns, to_ddl
from tallyhouse.errors import SchemaError


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], columns: Columns
) -> DataFrame:
    """Create a DataFrame from ``rows``, casting values to the declared column types. Omitted values are null."""
    unknown_columns = {name for row in rows for name in row} - set(columns)
    if unknown_columns:
        raise SchemaError(f"unknown columns: {', '.join(sorted(unknown_columns))}")
    if not rows:
        return spark.createDataFrame([], to_ddl(columns))
    structs = [
        F.struct(
            *(
                F.lit(row.get(name)).cast(dtype).alias(name)
                for name, dtype in columns.items()
            )
        )
        for row in rows
    ]
    return spark.tvf.inline(F.array(*structs))
