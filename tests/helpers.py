"""Helpers for building test inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.columns import Columns, to_ddl
from tallyhouse.tables.catalog import Table


def get_data_dir(name: str) -> str:
    """Return the path of a dataset directory under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def create_df(
    spark: SparkSession, columns: Columns | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from the given tuples."""
    schema = StructType.fromDDL(
        columns if isinstance(columns, str) else to_ddl(columns)
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(2)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.where(F.assert_true(F.rand() < 0, "broken on purpose").isNull())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table: Table, method: str) -> Iterator[None]:
    """Inject a crash just before ``method`` runs on ``table``, and assert that the block raises it."""
    original = getattr(type(table), method)

    def crash_on_target_table(self: Table, *args: object, **kwargs: object) -> object:
        if self.sql_name == table.sql_name:
            raise SimulatedCrash("stopped on purpose")
        return original(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(type(table), method, crash_on_target_table)
        yield


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node: JavaObject) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.longMetric("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return records_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(
        df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    )


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of a column."""
    return [value for (value,) in collect_sorted_tuples(df.select(column))]


def read_dataset_rows(
    data_dir: str, name: str, columns: list[str] | None = None
) -> list[tuple]:
    """Read a dataset as sorted tuples without using Spark."""
    return collect_sorted_tuples(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=columns)
    )


def build_sql_test_cases(*modules: ModuleType) -> list:
    """Build test cases pairing each query in the modules with its corresponding ``_SQL`` constant."""
    return [
        pytest.param(getattr(module, query_name), sql, id=query_name)
        for module in modules
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
        and hasattr(module, query_name := name.removesuffix("_SQL").lower())
    ]


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating float differences caused by summation order."""
    actual_rows = collect_sorted_tuples(actual_df)
    expected_rows = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            assert len(actual_row) == len(
                expected_row
            ), f"{actual_row} != {expected_row}"
            assert all(
                map(_values_match, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the SQL query's result."""
    expected = run_sql(sql, data_dir)
    actual_types = [
        (field.name, field.type) for field in to_arrow_schema(actual_df.schema)
    ]
    assert actual_types == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual_types} != {expected.schema}"
    assert_rows_equal(actual_df, collect_sorted_tuples(expected))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (1, repr(value) if isinstance(value, list | dict) else value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
