"""Catalog tables partitioned by one column, so a job reads or reloads only the partitions it needs."""

from typing import Self

from pyspark.sql import DataFrame

from tallyhouse.columns import Columns, to_ddl, named, quote, enforce_schema
from tallyhouse.storage.files import generate_run_name
from tallyhouse.storage.scratch import write_with_metrics
from tallyhouse.tables.catalog import Namespace


class PartitionedTable:
    """An external Parquet table with one catalog partition for each value of ``column``."""

    def __init__(self, namespace: Namespace, name: str, column: str) -> None:
        self.namespace = namespace
        self.spark = namespace.spark
        self.name = name
        self.column = column
        self.sql_name = namespace.sql_name(name)

    def create(self, columns: Columns) -> Self:
        """Create the table if it does not exist. ``columns`` must include the partition column."""
        location = self._new_folder("parts")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({to_ddl(columns)}) USING parquet "
            f"PARTITIONED BY ({quote(self.column)}) LOCATION ?",
            [location],
        )
        return self

    def read(self) -> DataFrame:
        """Read the table. A filter on the partition column prunes other partitions before their files are listed."""
        return self.spark.table(self.sql_name)

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions. There is no shuffle, so all tasks share the write of a large partition."""
        enforce_schema(df, dict(self.read().dtypes)).write.insertInto(self.sql_name)
        # The DataFrame may belong to a streaming query's session, whose writes don't refresh this session's cache.
        self.spark.catalog.refreshTable(self.sql_name)

    def replace_part(self, partition_value: str, df: DataFrame) -> int:
        """Overwrite one partition with the rows of ``df`` that match ``partition_value``, and return their count.

        The rows are written to a new directory before the partition location is updated, so a failed reload
        preserves the old data. No other partition is read or written.
        """
        columns = dict(self.read().dtypes)
        partition_df = (
            enforce_schema(df, columns)
            .filter(named(self.column) == partition_value)
            .drop(self.column)
        )
        location = self._new_folder("reload")
        metrics = write_with_metrics(partition_df, location)
        partition_spec = f"PARTITION ({quote(self.column)} = ?)"
        for alter_clause in (
            f"ADD IF NOT EXISTS {partition_spec} LOCATION ?",
            f"{partition_spec} SET LOCATION ?",
        ):
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} {alter_clause}",
                [partition_value, location],
            )
        return metrics["rows"]

    def _new_folder(self, prefix: str) -> str:
        return f"{self.namespace.folder}/{self.name}/{generate_run_name(prefix)}"
