"""Catalog registration for range-partitioned tables.

Each range directory is a partition of an ordinary partitioned table, and the public name is a view over the
active partitions. Spark can swap only one partition at a time, but it redefines a view atomically, so readers
never see a partially applied change to multiple ranges.
"""

import re
import zlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.columns import Columns, to_ddl, quote


def get_partitioned_table_name(table_name: str, columns: Columns) -> str:
    """Return the name of the partitioned table that backs a view. The name includes a hash of the schema."""
    return f"{table_name}_parts_{zlib.crc32(to_ddl(columns).encode()):08x}"


def publish_partitions(
    spark: SparkSession,
    view: str,
    backing_table: str,
    columns: Columns,
    version: str,
    paths: Sequence[str],
) -> None:
    """Point ``view`` at exactly the partitions in ``paths`` and record ``version``. Safe to retry after a failure."""
    root = version.rpartition("/")[0]
    target_partitions = {
        re.sub(r"\W", "_", path.removeprefix(root)): path for path in paths
    }
    definition = (
        f"({to_ddl(columns)}, _part string) USING parquet PARTITIONED BY (_part)"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {backing_table} {definition} LOCATION ?", [root]
    )
    existing_partitions = {
        row[0].removeprefix("_part=")
        for row in spark.sql(f"SHOW PARTITIONS {backing_table}").collect()
    }
    if missing_partitions := sorted(target_partitions.keys() - existing_partitions):
        add_clauses = " ".join(
            f"PARTITION (_part = '{partition}') LOCATION ?"
            for partition in missing_partitions
        )
        spark.sql(
            f"ALTER TABLE {backing_table} ADD {add_clauses}",
            [target_partitions[partition] for partition in missing_partitions],
        )

    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    partition_values = (
        ", ".join(f"'{partition}'" for partition in target_partitions) or "NULL"
    )
    select_list = (
        f"/* {version.removeprefix(root + '/')} */ {', '.join(map(quote, columns))}"
    )
    spark.sql(
        f"{command} VIEW {view} AS SELECT {select_list} FROM {backing_table} WHERE _part IN ({partition_values})"
    )
    if drop_clauses := ", ".join(
        f"PARTITION (_part = '{partition}')"
        for partition in existing_partitions - target_partitions.keys()
    ):
        # The table is external, so dropping partitions does not delete their files.
        spark.sql(f"ALTER TABLE {backing_table} DROP {drop_clauses}")


def parse_view_version(view_text: str) -> str | None:
    """Return the last path segment of the ``version`` set by :func:`publish_partitions`, or None for other views."""
    match = re.match(r"SELECT /\* (version-\S+) \*/", view_text)
    return match and match[1]
