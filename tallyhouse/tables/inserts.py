"""Table inserts with column defaults, type casting, constraint validation and serial id assignment."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import named
from tallyhouse.errors import ConstraintViolationError
from tallyhouse.functions.text import concat_matching_names, read_as
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.quality import flag_orphans, find_duplicate_keys
from tallyhouse.storage.scratch import Scratch
from tallyhouse.tables.catalog import WriterCheckpoint, Table
from tallyhouse.tables.spec import TableSpec, Unique

REASON_COLUMN = "reason"

_RAW_INPUT_COLUMN = "_given"
_INTERNAL_REASON_COLUMN = "_reason"


@dataclass(frozen=True)
class InsertReport:
    """Counts of inserted and rejected rows."""

    inserted: int
    rejected: int


def insert(
    table: Table,
    df: DataFrame,
    id_order: Sequence[str] = (),
    rejects: Table | None = None,
    checkpoint: WriterCheckpoint | None = None,
) -> InsertReport:
    """Append the rows that satisfy the table's constraints.

    Columns are matched by name. Missing columns get their defaults, and strings are cast to the target type.
    Serial ids are assigned in ``id_order`` to valid rows only, so they have no gaps. Invalid rows are written to
    ``rejects`` with their original values and the violated constraints in ``reason``. Without ``rejects``, a
    single invalid row fails the whole insert.
    """
    state = table.state()
    spec = state.spec
    if spec.serial and not id_order:
        raise ValueError(
            f"id_order must say in which order {table.name} gives out its ids"
        )
    if state.includes(checkpoint):
        return InsertReport(0, 0)

    with Scratch(table.spark) as scratch:
        is_rejected = F.col(_INTERNAL_REASON_COLUMN) != ""
        sort_columns = {
            f"_order_{index}": F.col(_RAW_INPUT_COLUMN)[name]
            for index, name in enumerate(id_order)
        }
        validated_df = _cast_and_validate_rows(table, spec, df, scratch).withColumns(
            sort_columns
        )
        validated_df = validated_df.withColumn(
            _RAW_INPUT_COLUMN, F.when(is_rejected, F.col(_RAW_INPUT_COLUMN))
        )
        if spec.serial:
            # An empty reason sorts first, so valid rows are numbered before rejected ones.
            validated_df = number_rows(
                validated_df,
                [_INTERNAL_REASON_COLUMN, *sort_columns],
                spec.serial,
                state.last_id + 1,
                scratch,
            )
        else:
            validated_df = scratch.save(validated_df)

        rejected_df = validated_df.filter(is_rejected).select(
            f"{_RAW_INPUT_COLUMN}.*",
            F.col(_INTERNAL_REASON_COLUMN).alias(REASON_COLUMN),
        )
        rejected_count = 0
        if rejects is None:
            require_no_rejects(rejected_df)
        elif rejected_count := rejected_df.count():
            rejects.append(rejected_df, checkpoint)
        return InsertReport(
            table.append(
                validated_df.filter(~is_rejected).drop(
                    _RAW_INPUT_COLUMN, _INTERNAL_REASON_COLUMN, *sort_columns
                ),
                checkpoint,
            ),
            rejected_count,
        )


def require_no_rejects(rejected_df: DataFrame) -> None:
    """Raise ``ConstraintViolationError`` with a sample row and its ``reason`` if any row was rejected."""
    sample_row = rejected_df.first()
    if sample_row is not None:
        raise ConstraintViolationError(
            f"refused for {sample_row[REASON_COLUMN]}: {sample_row}"
        )


def _cast_and_validate_rows(
    table: Table, spec: TableSpec, df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Cast rows to the table schema, adding columns for the raw input and any constraint violations."""
    source_types = dict(df.dtypes)
    target_types = {
        name: dtype for name, dtype in spec.columns.items() if name != spec.serial
    }
    typed_df = df.select(
        *(
            _build_insert_column(name, dtype, source_types.get(name), spec).alias(name)
            for name, dtype in target_types.items()
        ),
        F.struct("*").alias(_RAW_INPUT_COLUMN),
    )
    violations = {
        f"{name}_unreadable": F.col(_RAW_INPUT_COLUMN)[name].isNotNull()
        & named(name).isNull()
        for name, dtype in target_types.items()
        if source_types.get(name, dtype) != dtype
    }
    violations |= {
        check.name: check.is_broken()
        for check in spec.checks
        if spec.serial not in check.columns
    }
    for key in spec.foreign_keys:
        parent_df = table.namespace.table(key.parent).read()
        typed_df = flag_orphans(
            typed_df, key.column, parent_df, key.parent_column, f"_{key.name}"
        )
        violations[key.name] = named(f"_{key.name}")
    for key in spec.unique_keys:
        if spec.serial not in key.columns:
            typed_df = _flag_key_conflicts(typed_df, table.read(), key, scratch)
            violations[key.name] = named(f"_{key.name}")
    return typed_df.select(
        *map(named, target_types),
        _RAW_INPUT_COLUMN,
        concat_matching_names(violations).alias(_INTERNAL_REASON_COLUMN),
    )


def _build_insert_column(
    name: str, target_type: str, source_type: str | None, spec: TableSpec
) -> Column:
    if source_type is None:
        return F.lit(spec.defaults.get(name)).cast(target_type)
    return cast_for_assignment(named(name), source_type, target_type)


def cast_for_assignment(value: Column, source_type: str, target_type: str) -> Column:
    """Cast a value for assignment to a ``target_type`` column, returning null if the cast fails.

    As in SQL databases, a fractional value assigned to an integer column is rounded; a plain cast would truncate it.
    """
    if source_type == target_type:
        return value
    if source_type == "string":
        return read_as(value, target_type)
    is_fractional = source_type.startswith(("float", "double", "decimal"))
    return (
        F.round(value) if is_fractional and target_type.endswith("int") else value
    ).try_cast(target_type)


def _flag_key_conflicts(
    df: DataFrame, existing_df: DataFrame, key: Unique, scratch: Scratch
) -> DataFrame:
    """Flag each row whose key already exists in the table or is duplicated in the input."""
    key_columns = list(key.columns)
    incoming_keys_df = df.select(*key_columns)
    existing_keys_df = existing_df.join(
        incoming_keys_df.distinct(), key_columns, "left_semi"
    ).select(*key_columns)
    conflicts_df = scratch.save(
        find_duplicate_keys(incoming_keys_df.union(existing_keys_df), key_columns)
    )
    return df.join(
        conflicts_df.select(*key_columns, F.lit(True).alias(f"_{key.name}")),
        key_columns,
        "left",
    )
