"""Export trip files for downstream tools and test loads, and maintain the trip table partitioned by month."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.columns import enforce_schema
from tallyhouse.datasets.trips import TRIP_COLUMNS, clean_trips, with_pickup_month
from tallyhouse.operators.cleaning import nullify_missing_markers
from tallyhouse.operators.sampling import sample_file_rows
from tallyhouse.sources.csv_files import LF_CSV, read_csv, write_csv
from tallyhouse.sources.exports import Export
from tallyhouse.storage.scratch import Scratch, materialize_with_metrics
from tallyhouse.tables.catalog import Namespace
from tallyhouse.tables.partitioned import PartitionedTable


def convert_trips(
    source: str, parquet_output: Export, csv_output: Export, namespace: Namespace
) -> int:
    """Round-trip Parquet trip data through CSV, publish it in both formats and return the row count.

    The namespace's ``trips_parquet`` and ``trips_csv`` tables always contain only the last completed run. The
    round trip keeps nulls consistent between the Parquet and CSV outputs.
    """
    spark = namespace.create().spark
    with Scratch(spark) as scratch:
        csv_path = scratch.new_path("csv")
        write_csv(enforce_schema(spark.read.parquet(source), TRIP_COLUMNS), csv_path)
        row_count = _publish_parquet_and_csv(
            nullify_missing_markers(read_csv(spark, csv_path, TRIP_COLUMNS, LF_CSV)),
            parquet_output,
            csv_output,
        )
    parquet_output.show_as(namespace.sql_name("trips_parquet"), TRIP_COLUMNS, "parquet")
    csv_output.show_as(
        namespace.sql_name("trips_csv"), TRIP_COLUMNS, "csv", **LF_CSV.reader_options()
    )
    return row_count


def export_sample(
    spark: SparkSession,
    source: str,
    parquet_output: Export,
    csv_output: Export,
    fraction: float = 0.01,
) -> int:
    """Publish the same reproducible random sample of Parquet rows as Parquet and CSV; return the row count."""
    return _publish_parquet_and_csv(
        sample_file_rows(spark.read.parquet(source), fraction),
        parquet_output,
        csv_output,
    )


def monthly_trips(
    namespace: Namespace, name: str = "trips_by_month"
) -> PartitionedTable:
    """Return the trip table partitioned by ``pickup_month``, creating it if it does not exist."""
    return PartitionedTable(namespace, name, "pickup_month").create(
        {**TRIP_COLUMNS, "pickup_month": "string"}
    )


def reload_month(table: PartitionedTable, month: str, trips_df: DataFrame) -> int:
    """Overwrite the partition for ``month`` (e.g. ``2024-01``) with its cleaned trips; return the row count."""
    return table.replace_part(month, with_pickup_month(clean_trips(trips_df)))


def _publish_parquet_and_csv(
    df: DataFrame, parquet_output: Export, csv_output: Export
) -> int:
    with parquet_output.replacing() as parquet_path, csv_output.replacing() as csv_path:
        materialized_df, metrics = materialize_with_metrics(df, parquet_path)
        write_csv(materialized_df, csv_path)
    return metrics["rows"]
